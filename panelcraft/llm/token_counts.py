"""Token counts of whole texts under a public tokenizer file.

Texts are encoded in Arrow batches by the ``tokenizers`` library; only the lengths leave
the task. Long texts are cut at places where the tokenizer always starts a new token, and
the pieces are encoded in batches of about equal bytes, so one long text never makes a
large batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_CHARS = 32_768
BATCH_CHARS = 524_288
# White space after anything else: no token of a word-splitting tokenizer spans this point.
BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file with truncation and padding off."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of at least ``size`` characters, cut only before white space that follows a non-space."""
    start = 0
    while len(text) - start > size:
        cut = BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def count_tokens(texts: list[str | None], tokenizer) -> np.ndarray:
    """Tokens of each text, in encoding batches of about BATCH_CHARS characters."""
    counts = np.zeros(len(texts), dtype=np.int64)
    batch: list[str] = []
    owner: list[int] = []
    chars = 0

    def encode() -> None:
        for i, e in zip(owner, tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
            counts[i] += len(e)

    for i, text in enumerate(texts):
        for piece in pieces(text or ""):
            batch.append(piece)
            owner.append(i)
            chars += len(piece)
            if chars >= BATCH_CHARS:
                encode()
                batch, owner, chars = [], [], 0
    encode()
    return counts


def add_token_counts(docs: DataFrame, tokenizer_path: str, row_id: str = "doc_id", text: str = "text",
                     limit: int = 1024) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null text counts as empty: no bytes, no tokens. No special tokens are added; a special
    token's own string inside a text is one token, as the library has it. Repeated rows are
    counted one by one; other columns are left out.
    """
    id_type = docs.schema[row_id].dataType
    schema = T.StructType([T.StructField(row_id, id_type), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is its own; Spark runs tasks side by side
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            texts = batch.column(1)
            n = count_tokens(texts.to_pylist(), tokenizer)
            size = pa.compute.fill_null(pa.compute.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(n), pa.array(n > limit)], schema.names)

    return docs.select(row_id, text).mapInArrow(run, schema)
