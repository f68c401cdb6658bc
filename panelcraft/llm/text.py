"""Words, and lines of text, as column expressions and small helpers for Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
SEPARATOR_RUN = r"[\x20\x09-\x0D]+"
WORD_RUN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; no words for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lowered_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8 with A-Z lower-cased; bytes.split cuts at the same six separators."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def blocks(texts: Iterable[str | None], max_chars: int) -> Iterator[tuple[int, int, list[str]]]:
    """Consecutive runs (start, end, texts) of about max_chars characters; a longer text is a run of its own."""
    start, run, chars = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if run and chars + len(text) > max_chars:
            yield start, i, run
            start, run, chars = i, [], 0
        run.append(text)
        chars += len(text)
    if run:
        yield start, start + len(run), run
