"""Language identification by character language models.

One interpolated Kneser-Ney model per language is trained on a bounded sample of labelled
documents. The models share sorted arrays of character n-gram hashes with one column of log
probabilities per language, so a single search serves all languages. A text goes to the
language with the lowest cross-entropy per character; a text that fits even that language
more like shuffled letters than like held-out documents is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.text import blocks

# The labelled sample, per language: so many whole documents at most, of about so many characters together.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 1_000_000
# Documents longer than this are sampled after all others, the shortest first.
LONG_DOCUMENT = 10_000
ORDER = 4
UNKNOWN = "und"
# One document in so many of the sample calibrates the rejection instead of training.
CALIBRATION_STEP = 5
# Share of the uniform distribution over characters that no language has seen.
CHARSET = 20_000
BLOCK_CHARS = 500_000
NOT_LETTERS = re.compile(r"[\W\d_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, runs of non-letters as one space, and where each text ends.

    Every text starts and ends with a space, and ORDER - 1 zeros come before it.
    """
    clean = ["\0" * (ORDER - 1) + " " + NOT_LETTERS.sub(" ", t).strip().lower() + " " for t in texts]
    points = np.frombuffer("".join(clean).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return points, np.cumsum([len(t) for t in clean])


def hashes(points: np.ndarray) -> dict[int, np.ndarray]:
    """By order 0 to ORDER: a 64-bit hash of that many characters up to and including each place."""
    out = {0: np.zeros(len(points), dtype=np.uint64)}
    chars = points.astype(np.uint64) + np.uint64(1)
    for k in range(1, ORDER + 1):
        longer = chars.copy()
        longer[1:] += out[k - 1][:-1]
        longer *= _MIX
        out[k] = longer ^ (longer >> np.uint64(31))
    return out


@dataclass
class LanguageModels:
    """Sorted n-gram hashes by order, shared by all languages, with a column per language.

    ``logs`` holds interpolated log probabilities; ``backoff`` the log weight that a context
    leaves to the next shorter one. ``limit`` is the cross-entropy per character beyond which
    a text is rejected, ``spread`` the deviation of a single character's.
    """

    languages: list[str]
    grams: dict[int, np.ndarray] = field(default_factory=dict)
    logs: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    backoff: dict[int, np.ndarray] = field(default_factory=dict)
    limit: np.ndarray | None = None
    spread: np.ndarray | None = None

    def char_logs(self, keys: dict[int, np.ndarray], places: np.ndarray, order: int) -> np.ndarray:
        """Log probability under each language of the characters at ``places``."""
        if order == 0:
            return np.full((len(places), len(self.languages)), -np.log(CHARSET), dtype=np.float32)
        wanted = keys[order][places]
        at, found = _find(self.grams[order], wanted)
        out = self.logs[order][at]
        missing = np.flatnonzero(~found)
        if len(missing):
            rest = self.char_logs(keys, places[missing], order - 1)
            context = keys[order - 1][places[missing] - 1]
            at, found = _find(self.contexts[order], context)
            out[missing] = rest + np.where(found[:, None], self.backoff[order][at], np.float32(0))
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the characters counted."""
        points, ends = characters(texts)
        keys = hashes(points)
        scored = np.flatnonzero(points)
        logs = self.char_logs(keys, scored, ORDER)
        total = np.vstack([np.zeros((1, len(self.languages))), np.cumsum(logs, axis=0, dtype=np.float64)])
        last = np.searchsorted(scored, ends)
        first = np.concatenate([[0], last[:-1]])
        n = last - first
        return (total[first] - total[last]) / n[:, None], n

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, confidence (0 to 1) and whether the text is rejected."""
        entropy, n = self.cross_entropy(texts)
        best = np.argmin(entropy, axis=1)
        least = entropy[np.arange(len(best)), best]
        # Characters of one text depend on each other: evidence beyond some thirty no longer counts in full.
        odds = np.exp((least[:, None] - entropy) * np.minimum(n, 30)[:, None])
        return best, 1 / odds.sum(axis=1), least > self.limit[best] + self.spread[best] / np.sqrt(n)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def train(texts: list[str], labels: list[str]) -> LanguageModels:
    """Interpolated Kneser-Ney models of all labelled languages, calibrated on held-out texts.

    The highest order uses counts, lower orders the number of different characters seen
    before the n-gram. Each language has its own discount per order, n1 / (n1 + 2 n2).
    """
    languages = sorted(set(labels))
    number = {name: i for i, name in enumerate(languages)}
    seen = dict.fromkeys(languages, 0)
    fit, held = [], []
    for text, label in zip(texts, labels):
        seen[label] += 1
        (fit if seen[label] % CALIBRATION_STEP else held).append((text, number[label]))
    own, before, found = _distinct_grams(fit, len(languages))
    grams, first, row = {}, {}, {0: np.zeros(len(found), dtype=np.int64)}
    for k in range(1, ORDER + 1):
        grams[k], first[k], row[k] = np.unique(own[k], return_index=True, return_inverse=True)
    counts = {ORDER: found}
    for k in range(ORDER - 1, 0, -1):
        counts[k] = np.zeros((len(grams[k]), len(languages)))
        np.add.at(counts[k], row[k][first[k + 1]], counts[k + 1] > 0)
    models = LanguageModels(languages, grams)
    lower = np.full((1, len(languages)), 1 / CHARSET)
    for k in range(1, ORDER + 1):
        ones, twos = (counts[k] == 1).sum(axis=0), (counts[k] == 2).sum(axis=0)
        discount = np.clip(ones / np.maximum(ones + 2 * twos, 1), 0.1, 0.9)
        context, at = np.unique(before[k - 1][first[k]], return_inverse=True)
        total, types = np.zeros((2, len(context), len(languages)))
        np.add.at(total, at, counts[k])
        np.add.at(types, at, counts[k] > 0)
        known = total > 0
        left = np.where(known, discount * types / np.maximum(total, 1), 1.0)
        shorter = lower[row[k - 1][first[k]]]
        lower = np.maximum(counts[k] - discount, 0) / np.maximum(total, 1)[at] + left[at] * shorter
        models.logs[k], models.contexts[k] = np.log(lower).astype(np.float32), context
        models.backoff[k] = np.log(left).astype(np.float32)
    _calibrate(models, held or fit)
    return models


def _distinct_grams(fit: list[tuple[str, int]], n_languages: int) -> tuple[dict, dict, np.ndarray]:
    """Hashes by order of every distinct longest n-gram's end, of the place before it, and its counts per language.

    Texts are read in blocks, so that only distinct n-grams stay in memory.
    """
    parts = []
    for language in range(n_languages):
        for _, _, texts in blocks([t for t, k in fit if k == language], BLOCK_CHARS):
            points, _ = characters(texts)
            keys, places = hashes(points), np.flatnonzero(points)
            _, at, n = np.unique(keys[ORDER][places], return_index=True, return_counts=True)
            at = places[at]
            parts.append(([keys[k][at] for k in keys], [keys[k][at - 1] for k in keys], np.full(len(at), language), n))
    own, before = ({k: np.concatenate([p[side][k] for p in parts]) for k in range(ORDER + 1)} for side in (0, 1))
    _, first, row = np.unique(own[ORDER], return_index=True, return_inverse=True)
    counts = np.zeros((len(first), n_languages))
    np.add.at(counts, (row, np.concatenate([p[2] for p in parts])), np.concatenate([p[3] for p in parts]))
    return {k: v[first] for k, v in own.items()}, {k: v[first] for k, v in before.items()}, counts


def _calibrate(models: LanguageModels, held: list[tuple[str, int]]) -> None:
    """Set the rejection limit from held-out texts and the same texts with their letters shuffled.

    The limit lies halfway between the two, so letters in random order are rejected, as are
    languages that share only the alphabet. A language without held-out texts takes the
    average of the others.
    """
    rng = np.random.default_rng(7)
    languages = np.array([k for _, k in held])
    real, n, mixed = map(np.concatenate, zip(*[
        (*models.cross_entropy(texts), models.cross_entropy(["".join(rng.permutation(list(t))) for t in texts])[0])
        for _, _, texts in blocks([t for t, _ in held], BLOCK_CHARS)]))
    limit, spread = np.full((2, len(models.languages)), np.nan)
    for k in set(languages.tolist()):
        own = languages == k
        good, bad = np.average(real[own, k], weights=n[own]), np.average(mixed[own, k], weights=n[own])
        spread[k] = max(1.0, bad - good)
        limit[k] = good + spread[k] / 2
    models.limit = np.where(np.isnan(limit), np.nanmean(limit), limit)
    models.spread = np.where(np.isnan(spread), np.nanmean(spread), spread)


def labelled_sample(docs: DataFrame, training: Column, row_id: str, text: str, lang: str) -> DataFrame:
    """Whole labelled documents, the same for every run: the lowest id hashes of each language.

    Long documents come after all others, so that a few of them cannot use up the sample. At most
    SAMPLE_DOCUMENTS per language; documents stop being added once SAMPLE_CHARS is reached.
    """
    order = Window.partitionBy("_lang").orderBy(
        F.greatest("_n", F.lit(LONG_DOCUMENT)), F.xxhash64(F.col("_id")), "_id")
    able = docs.where(training & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(row_id).alias("_id"), F.col(lang).alias("_lang"), F.length(text).alias("_n"))
    chosen = able.withColumn("_k", F.row_number().over(order)).where(F.col("_k") <= SAMPLE_DOCUMENTS)
    before = F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ids = chosen.withColumn("_before", before).where(F.coalesce("_before", F.lit(0)) < SAMPLE_CHARS).select("_id", "_k")
    return docs.join(F.broadcast(ids), F.col(row_id) == F.col("_id")).select(
        F.col("_k"), F.col(text).alias("text"), F.col(lang).alias("lang"))


def identify(docs: DataFrame, training: Column | None = None, row_id: str = "doc_id", text: str = "text",
             lang: str = "lang") -> DataFrame:
    """Every document with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    The models learn from labelled rows where ``training`` holds (all by default). A null text,
    or one without a letter, is ``und`` with score 0 and rejected; so is every text when no row
    can be learned from. Other texts get the nearest language even when rejected. Repeated rows
    are judged alike; columns of the same names are replaced.
    """
    sample = labelled_sample(docs, F.lit(True) if training is None else training, row_id, text, lang).orderBy(
        "lang", "_k").toPandas()
    kept = docs.drop("lang_pred", "score", "rejected")
    if sample.empty:
        return kept.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("rejected"))
    models = docs.sparkSession.sparkContext.broadcast(train(sample["text"].tolist(), sample["lang"].tolist()))

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(models.value.languages, dtype=object)
        for texts in batches:
            if not len(texts):
                continue
            out = [(names[best], score, rejected) for _, _, run in blocks(texts, BLOCK_CHARS)
                   for best, score, rejected in [models.value.predict(run)]]
            yield pd.DataFrame(dict(zip(("lang_pred", "score", "rejected"), map(np.concatenate, zip(*out)))))

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    judged = kept.withColumn("_l", nearest(F.coalesce(F.col(text), F.lit(""))))
    return judged.select(
        *kept.columns, F.when(lettered, F.col("_l.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, F.col("_l.score")).otherwise(0.0).alias("score"),
        (~lettered | F.col("_l.rejected")).alias("rejected"))
