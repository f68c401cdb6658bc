"""Quality rules: text statistics, and documents left with little after repeated lines go.

Lines that many documents of one host share (navigation, notices, templates) are found by
counting, for every normalised line, the distinct texts of the host that hold it. Lines
above the limit are taken out of every document but the first that holds them and passes the
text statistics; a document that loses most of its words that way is rejected. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.text import SEPARATOR_RUN, WORD_RUN, let, words
from panelcraft.sources.tables import cut_lineage

# A line is common when at least so many distinct texts of its host hold it, however large the host.
HOST_TEXTS = 20
# A document is depleted when common lines hold more than this share of its words.
DEPLETED = 0.5
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"


def repeated_window_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first one included.

    Windows are sorted by hash with their place, so equal ones are neighbours; the places
    they cover are counted once each.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), lambda i: F.struct(
        F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i")))
    repeated = let(F.sort_array(windows), lambda s: F.transform(
        F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
        lambda x: x["i"]))
    covered = let(repeated, lambda r: F.size(F.array_distinct(F.concat(
        r, F.transform(r, lambda i: i + 1), F.transform(r, lambda i: i + 2)))))
    return F.when(F.size(tokens) >= 4, F.coalesce(covered, F.lit(0))).otherwise(0).cast("long")


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; zeros for null text."""
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(WORD_RUN))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.length(full) - F.length(F.regexp_replace(full, WORD_RUN, ""))).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(full, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words")))


def fails(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or over half the words in repeated three-word windows."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > 50 * n_words)


def read_texts(docs: DataFrame, row_id: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """One row per document: id, host key, hash of the text, its statistics, and every line with a word.

    A line is the hash of its normalised form, with its words. Normalising lower-cases the line and folds
    runs of white space, as in the rest of a page template.
    """
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(WORD_RUN))
    parts = F.transform(lines, lambda line: F.struct(
        F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SEPARATOR_RUN, " ")))).alias("line"),
        F.size(words(line)).alias("n_words")))
    return docs.select(
        F.col(row_id).alias("_id"), F.xxhash64(F.col(host)).alias("_host"), F.xxhash64(F.col(text)).alias("_text"),
        text_statistics(F.col(text)).alias("_s"), parts.alias("_parts"))


def host_lines(texts: DataFrame) -> DataFrame:
    """One row per line: document, host key, hash of the text, whether the text fails, hash of the line, words."""
    return texts.select(
        "_id", "_host", "_text", fails(F.col("_s.n_words"), F.col("_s.n_repeat_words")).alias("_failed"),
        F.explode("_parts").alias("_part"),
    ).select("_id", "_host", "_text", "_failed", F.col("_part.line").alias("_line"), F.col("_part.n_words").alias("_words"))


def common_lines(lines: DataFrame, host_texts: int = HOST_TEXTS) -> DataFrame:
    """Lines above the limit, per host, with the first document that holds them and does not fail by itself.

    Exact copies of a text count once, so a copied document alone never makes its lines common.
    """
    texts = lines.groupBy("_host", "_line", "_text").agg(
        F.min(F.when(~F.col("_failed"), F.col("_id"))).alias("_id"))
    return texts.groupBy("_host", "_line").agg(F.count("*").alias("_n"), F.min("_id").alias("_first")).where(
        F.col("_n") >= host_texts).select("_host", "_line", "_first")


def depleted_documents(lines: DataFrame, common: DataFrame, depleted: float = DEPLETED) -> DataFrame:
    """Ids of documents whose common lines hold more than the given share of their words."""
    marked = lines.join(common, ["_host", "_line"], "left")
    lost = F.sum(F.when(F.col("_id") != F.col("_first"), F.col("_words")).otherwise(0))
    return marked.groupBy("_id").agg(lost.alias("_lost"), F.sum("_words").alias("_all")).where(
        F.col("_lost") > F.lit(depleted) * F.col("_all")).select("_id")


def judge(docs: DataFrame, row_id: str = "doc_id", host: str = "source", text: str = "text",
          host_texts: int = HOST_TEXTS, depleted: float = DEPLETED) -> DataFrame:
    """One row per document: its id, its statistics and the verdict.

    Returns ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half the words in repeated three-word windows)
    and ``kept``. Null and blank texts have zeros and fail. A null host is a host of its own.
    Rows that repeat an id are judged together on common lines. Other columns are left out, and
    the texts are read once.
    """
    texts = cut_lineage(read_texts(docs, row_id, host, text), "text-lines")
    lines = host_lines(texts)
    common = cut_lineage(common_lines(lines, host_texts), "common-lines")
    gone = cut_lineage(depleted_documents(lines, common, depleted), "depleted").withColumn("_gone", F.lit(True))
    return texts.select("_id", "_s.*").join(gone, "_id", "left").withColumn(
        "base_failed", fails(F.col("n_words"), F.col("n_repeat_words"))).withColumn(
        "kept", ~F.col("base_failed") & F.col("_gone").isNull()).drop("_gone").withColumnRenamed("_id", row_id)
