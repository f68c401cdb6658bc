"""Corpus jobs over the delivered tables: each is one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm import warc
from panelcraft.llm.document_scores import score_documents
from panelcraft.llm.language_id import identify
from panelcraft.llm.line_frequency import judge
from panelcraft.llm.merkle import merkle_manifest, row_digest
from panelcraft.llm.mixing import mix
from panelcraft.llm.near_duplicates import near_duplicates
from panelcraft.llm.packing import pack
from panelcraft.llm.ranked_search import ranked_search
from panelcraft.llm.sharding import balanced_shards
from panelcraft.llm.token_counts import add_token_counts
from panelcraft.llm.url_filter import Rule, judge_urls
from panelcraft.llm.vector_search import top_inner_products
from panelcraft.session import ship_package
from panelcraft.sources.tables import read_table, work_dir

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _held_out(folds: int) -> Column:
    """One fold of the documents, by checksum of the id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages with equal payloads kept once, and list the records read back."""
    ship_package(spark)
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload"))
    path = work_dir(spark, "archives")
    warc.write_archives(pages, path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Batch, slot and padded length of every document."""
    return pack(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources takes of every document, and when in training it comes."""
    mixed = mix(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "positions",
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last())


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return judge(read_table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document, by three-word shingles and a similarity of 0.85."""
    ship_package(spark)
    return near_duplicates(read_table(spark, root, "documents"), width=3, percent=85)


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector, on vectors rounded down to 1/64."""
    ship_package(spark)
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    vectors = read_table(spark, root, "embeddings").where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors)


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned outside the held-out fold."""
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return identify(docs, training=~_held_out(4)).select(
        "doc_id", _held_out(4).alias("held_out"), "lang_pred", "score", "rejected")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in TOKENIZER_DIR."""
    ship_package(spark)
    return add_token_counts(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    ship_package(spark)
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under word frequencies and under the subword lattice."""
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scores = score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ~_held_out(7))
    return scores.select("doc_id", _held_out(7).alias("held_out"), *scores.columns[1:])


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match every benchmark item best by words."""
    ship_package(spark)
    return ranked_search(read_table(spark, root, "benchmark"), read_table(spark, root, "documents"))


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, with the texts of one document in five lower-cased after the digests were taken."""
    ship_package(spark)
    docs = read_table(spark, root, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lowered).otherwise(F.col("text"))
    digest = lambda text: row_digest(*[F.col(c) for c in columns], text)
    return merkle_manifest(docs, "doc_id", "source", digest(F.col("text")), digest(changed))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes, in the order of the documents table."""
    placed = balanced_shards(read_table(spark, root, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
