"""Encoding documents as SentencePiece ids, and decoding them."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import table
from airlake.llm.piece_transducer import compiled

#: The model file in the folder that TOKENIZER_DIR names.
MODEL_FILE = "piece_bpe_32k.model"
#: Bytes of text whose ids are handed on together.
SLICE_BYTES = 4 << 20


def read_model(path: str | None = None) -> bytes:
    """The content of a model file that the driver can open; executors get it with their tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids``, their number ``n_ids``, and ``exact``: whether decoding gives the text back.

    An empty text has no ids; a null text has null ids, 0 of them, and is exact. A text isn't exact
    when it holds the character that stands for a space in pieces. Whole texts are encoded.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = compiled(model)
        for batch in batches:
            size = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
            for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
                texts = part.column("text").to_pylist()
                ids = [np.frombuffer(pieces.encode(x or ""), np.int32) for x in texts]
                exact = [pieces.decode(i.tolist()) == (x or "") for x, i in zip(texts, ids, strict=True)]
                lengths = np.array([len(i) for i in ids], np.int64)
                offsets = pa.array(np.concatenate([[0], lengths.cumsum()]).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)), mask=part.column("text").is_null())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(lengths), pa.array(exact)], ["doc_id", "ids", "n_ids", "exact"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, n_ids long, exact boolean")


def decoded_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; null ids give a null text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = compiled(model)
        for batch in batches:
            texts = [None if x is None else pieces.decode(x) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of all documents of a data folder."""
    return encoded_documents(table(spark, data_dir, "documents"), read_model())
