"""A quality score for documents from boosted trees over statistics of their texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.boosted_trees import Forest, fit_forest
from airlake.llm.common import checkpointed, documents_among, hashed_sample, table

#: Labelled rows that a forest is fitted on at most; beyond that, a hash of the id chooses.
TRAINING_ROWS = 50_000
#: Documents of at least this score count as good.
THRESHOLD = 0.3

#: Kinds of bytes whose shares of a text are statistics; bytes from 128 up belong to other letters.
BYTE_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t\r\x0b\x0c",
    "line": b"\n",
    "stop": b".,;:?'\"",
    "shout": b"!",
    "bracket": b"()[]{}<>|/\\",
    "symbol": b"#$%&*+-=@^_`~",
    "other": bytes(range(128, 256)),
}
KIND_OF_BYTE = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate(BYTE_KINDS.values(), 1):
    KIND_OF_BYTE[list(_bytes)] = _kind

STATISTICS = ["control", *BYTE_KINDS, "log_bytes", "log_words", "word_length", "distinct_words", "distinct_lines", "words_a_line", "most_common_line"]


def text_statistics(text: bytes) -> list[float]:
    """The statistics of one text in UTF-8, in the order of ``STATISTICS``; an empty text has zeros."""
    if not text:
        return [0.0] * len(STATISTICS)
    kinds = np.bincount(KIND_OF_BYTE[np.frombuffer(text, np.uint8)], minlength=len(BYTE_KINDS) + 1)
    words, lines = text.split(), text.splitlines()
    distinct_lines = set(lines)
    n, most = max(1, len(words)), 1
    if len(distinct_lines) < len(lines):
        sizes: dict[bytes, int] = {}
        for line in lines:
            sizes[line] = sizes.get(line, 0) + 1
        most = max(sizes.values())
    shape = [np.log1p(len(text)), np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n]
    return [*(kinds / len(text)), *shape, len(distinct_lines) / max(1, len(lines)), len(words) / max(1, len(lines)), most / max(1, len(lines))]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, the statistics of its whole text; null counts as empty."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(x.as_py() or b"") for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(measure, "doc_id long, stats array<double>")


def fit_quality(stats: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Forest:
    """A forest fitted on the labelled documents; ``labels`` has ``doc_id`` and ``quality``.

    Null labels are left out. At most ``most`` rows reach the driver, chosen by a hash of the id.
    """
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double"))
    chosen = hashed_sample(stats.join(labels, "doc_id"), most, "doc_id").select("stats", "quality").toPandas()
    rows = np.array(chosen["stats"].tolist(), float).reshape(len(chosen), len(STATISTICS))
    return fit_forest(rows, chosen["quality"].to_numpy(float))


def quality_scores(stats: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is good."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("stats").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(forest.probability(rows))], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double")


def held_out() -> F.Column:
    """Whether a document is kept out of the training, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with its quality score, from a forest fitted on four fifths of the labels.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 for a score of at least
    ``THRESHOLD``). Null and empty texts get the score that their statistics, all zero, lead to.
    """
    stats = checkpointed(document_statistics(docs))
    forest = fit_quality(stats, labels.where(~held_out()))
    return quality_scores(stats, forest).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject, with all their columns."""
    return documents_among(docs, scored_documents(docs, labels).where("predicted = 1").select("doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents of a data folder."""
    return scored_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
