"""Documents to training batches: quality rules, language, near-duplicates, source mix, packing.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet
and read again as the next stage's documents. All but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.language_id import identify
from panelcraft.llm.line_frequency import judge
from panelcraft.llm.mixing import mix, training_order
from panelcraft.llm.near_duplicates import near_duplicates
from panelcraft.llm.packing import pack
from panelcraft.llm.running_totals import stored_order
from panelcraft.session import ship_package
from panelcraft.sources.tables import cut_lineage, read_table


READ = ("doc_id", "text", "lang", "source")


def apart(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in one, so that no stage takes them for its own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(F.lit(True).alias("_"), *others).alias("_others"))


def together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns of rows that were taken apart."""
    return rows.select(*[F.col(c) if c in READ else F.col("_others")[c].alias(c) for c in columns])


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text statistics or lose most words to lines their source repeats."""
    kept = cut_lineage(judge(docs).where("kept").select("doc_id").distinct(), "passing")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the corpus labels."""
    ship_package(spark)
    return together(identify(apart(docs)).where("NOT rejected"), docs.columns)


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document."""
    ship_package(spark)
    gone = cut_lineage(near_duplicates(docs).where("NOT kept").select("doc_id"), "near-duplicates")
    repeated = cut_lineage(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    once = docs.join(repeated, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id").dropDuplicates(["doc_id"]))
    return once.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source to its target, documents repeated or left out, in training order."""
    rows = apart(docs)
    return together(training_order(mix(rows), rows.columns), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its batch, slot and padded length; batches follow the order the mixture was written in."""
    return pack(docs, order=stored_order())


STAGES = [
    ("quality", quality),
    ("language", language),
    ("near_duplicates", near_duplicate),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training batches of all documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
