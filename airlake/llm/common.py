"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: space, and the control characters 9 to 13.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table of that name in a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written as a table to the session's checkpoint folder and read from there.

    Executors share that folder, so a lost one costs no rows, and later plans start afresh with the
    table's true size. The folder is the one the session names; only where it names none, one beside
    the session's tables is set.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, whose ``doc_id`` is in ``ids``; null matches null."""
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")


def joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """An equi-join in which a null key matches null; the keys come from ``left``."""
    other = right.withColumnsRenamed({k: f"{k} of right" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"`{k} of right`")) for k in keys]
    return left.join(other, same, how).drop(*(f"{k} of right" for k in keys))


def hashed_sample(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """At most ``most`` rows, about that many if there are more, chosen by a hash of ``key``.

    Tasks leave out most other rows themselves, so what they hand on doesn't grow with their number.
    """
    share = most / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 40)) < int(share * (1 << 40)))
    return rows.orderBy(F.xxhash64(F.lit(1), *key), *key).limit(most)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of equal key from batches that are sorted by it; a group may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)
