"""Language-model scores of documents: a subword lattice model beside a word-frequency baseline.

Words are counted over the whole corpus first. The probabilities of an existing subword
vocabulary's pieces are then fitted to those counts, and every distinct word gets its
probability over all segmentations once, however often it occurs. Documents look up frequent
words in a bounded table that ships with the tasks; their other words meet the word table in
a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.lattice import Lattice, load_pieces
from panelcraft.llm.text import blocks, lowered_words
from panelcraft.sources.tables import cut_lineage

# The most frequent words, at most so many, that tasks hold in memory.
FREQUENT_WORDS = 400_000
# Counts added to every piece, so that pieces the corpus lacks keep some probability.
PIECE_PRIOR = 0.01
# Rounds of fitting piece probabilities; held-out texts gain little after the fifth.
FITTING_ROUNDS = 5
BLOCK_CHARS = 1_000_000
HELD_WORDS = 300_000


def count_words(docs: DataFrame, text: str, training: Column) -> DataFrame:
    """(word, n, n_train): occurrences of every word in all texts and in training texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def flush() -> pd.DataFrame:
            out = pd.concat([pd.DataFrame({"word": list(c), "n": list(c.values()), "train": t}) for t, c in held.items()])
            for c in held.values():
                c.clear()
            return out.astype({"word": object, "n": "int64", "train": bool})

        for batch in batches:
            for text_, train in zip(batch["text"], batch["train"]):
                held[bool(train)].update(lowered_words(text_))
                if len(held[True]) + len(held[False]) > HELD_WORDS:
                    yield flush()
        yield flush()

    counted = docs.select(F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("train")).mapInPandas(
        run, "word binary, n long, train boolean")
    return counted.groupBy("word").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("train"), F.col("n")).otherwise(0)).alias("n_train"))


def fit_pieces(words: DataFrame, pieces: list[bytes], n_ends: int, rounds: int = FITTING_ROUNDS) -> np.ndarray:
    """Natural log probabilities of the pieces, then of the end of a text, fitted to word counts.

    The vocabulary's own order gives the first scores (the n-th piece weighs 1/n). Each round
    shares every word's count among its segmentations by their probability and adds up the
    uses of each piece over the whole word table.
    """
    context = words.sparkSession.sparkContext
    uses = 1 / np.arange(1, len(pieces) + 1)
    for _ in range(rounds):
        lattice = context.broadcast((pieces, np.log(uses / uses.sum())))

        def run(batches: Iterator[pd.DataFrame], lattice=lattice) -> Iterator[pd.DataFrame]:
            model, total = Lattice(*lattice.value), 0
            for batch in batches:
                total = total + model.expected_counts(batch["word"].tolist(), batch["n_train"].to_numpy(float))
            if np.ndim(total):
                used = np.flatnonzero(total)
                yield pd.DataFrame({"piece": used, "uses": total[used]})

        found = words.where("n_train > 0").select("word", "n_train").mapInPandas(run, "piece int, uses double").groupBy(
            "piece").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full(len(pieces), PIECE_PRIOR)
        uses[found["piece"]] += found["uses"]
    uses = np.append(uses, max(n_ends, 1))
    return np.log(uses / uses.sum())


def score_words(words: DataFrame, pieces: list[bytes], logs: np.ndarray) -> DataFrame:
    """The word table with ``lattice``, the base-10 log probability of each word."""
    lattice = words.sparkSession.sparkContext.broadcast((pieces, logs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Lattice(*lattice.value)
        for batch in batches:
            yield batch.assign(lattice=model.word_logs(batch["word"].tolist()) / np.log(10))

    return words.mapInPandas(run, "word binary, n long, n_train long, lattice double")


def frequent_limit(words: DataFrame, most: int = FREQUENT_WORDS) -> int:
    """The least count at which no more than ``most`` words are as frequent; counts are read on a log scale."""
    step = F.floor(F.log2("n") * 8)
    counts = words.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(
        F.desc("step")).toPandas()
    within = counts[counts["words"].cumsum() <= most]
    return int(within["least"].min()) if len(within) else 2**62


def score_documents(docs: DataFrame, vocabulary_path: str, training: Column, row_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document with its log10 probability under both models.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score`` (the lattice
    model). A null or blank text has the end alone. Repeated rows are scored one by one; other
    columns are left out. Without training texts every base probability is 1.
    """
    n_ends = docs.where(training).count()
    words = cut_lineage(count_words(docs, text, training), "word-counts")
    seen = words.agg(F.sum("n_train").alias("n"), F.count_if(F.col("n_train") > 0).alias("v")).first()
    n_train, distinct = (seen["n"] or 0) + n_ends, seen["v"] + (n_ends > 0)
    pieces = load_pieces(vocabulary_path)
    logs = fit_pieces(words, pieces, n_ends)
    scored = cut_lineage(score_words(words, pieces, logs[:-1]), "word-scores")
    least = frequent_limit(scored)
    base = F.log10((F.col("n_train") + 1) / F.lit(float(n_train + distinct + 1)))
    columns = ["word", (F.col("n_train") > 0).cast("long").alias("known"), base.alias("base"), "lattice"]
    frequent = scored.where(F.col("n") >= least).select(*columns).toPandas()
    rare = scored.where(F.col("n") < least).select(*columns)

    cut = cut_lineage(_look_up(docs.select(F.monotonically_increasing_id().alias("_row"), row_id, text),
                               row_id, text, frequent), "document-words")
    others = cut.select("_row", F.explode("rest").alias("_w")).select("_row", "_w.word", "_w.times")
    sums = others.join(rare, "word").groupBy("_row").agg(
        *[F.sum(F.col(c) * F.col("times")).alias(f"_{c}") for c in ("known", "base", "lattice")])
    end_base = float(np.log10((n_ends + 1) / (n_train + distinct + 1)))
    zero = F.lit(0)
    return cut.join(sums, "_row", "left").select(
        row_id, (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("_known", zero) + F.lit(int(n_ends > 0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", zero) + F.lit(end_base)).alias("base_score"),
        (F.col("lattice") + F.coalesce("_lattice", zero) + F.lit(float(logs[-1] / np.log(10)))).alias("score"))


def _look_up(docs: DataFrame, row_id: str, text: str, frequent: pd.DataFrame) -> DataFrame:
    """Sums over each document's frequent words, and its other words with their counts."""
    table = docs.sparkSession.sparkContext.broadcast(
        (frequent["word"].map(bytes).tolist(), np.vstack([frequent[["known", "base", "lattice"]].to_numpy(float), np.zeros((1, 3))])))
    id_type = docs.schema[row_id].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, values = table.value
        places = {word: i for i, word in enumerate(known)}
        for batch in batches:
            for start, end, texts in blocks(batch[text], BLOCK_CHARS):
                split = [lowered_words(t) for t in texts]
                sizes = np.array([len(w) for w in split])
                flat = [w for own in split for w in own]
                at = np.fromiter(map(places.get, flat, repeat(len(known))), dtype=np.int64, count=len(flat))
                owner = np.repeat(np.arange(len(split)), sizes)
                sums = [np.bincount(owner, weights=values[at, k], minlength=len(split)) for k in range(3)]
                rest: list[Counter] = [Counter() for _ in split]
                for i in np.flatnonzero(at == len(known)):
                    rest[owner[i]][flat[i]] += 1
                yield pd.DataFrame({
                    "_row": batch["_row"].iloc[start:end].to_numpy(), row_id: batch[row_id].iloc[start:end].to_numpy(),
                    "words": sizes, "known": sums[0].astype(np.int64), "base": sums[1], "lattice": sums[2],
                    "rest": [[{"word": w, "times": n} for w, n in c.items()] for c in rest]})

    return docs.mapInPandas(
        run, f"_row long, `{row_id}` {id_type}, words long, known long, base double, lattice double, "
             "rest array<struct<word: binary, times: long>>")
