"""Near duplicates among embeddings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.binary_codes import similar_pairs
from airlake.llm.common import checkpointed, sorted_groups, table
from airlake.llm.components import connected_components

#: The cosine from which vectors link, and the chance that a pair at just that cosine is missed.
LEAST_COSINE = 0.9
MISSED = 0.001
#: Vectors in a bucket, about, if none are alike; and vectors that one task compares at a time.
BUCKET_ROWS = 500
BLOCK_ROWS = 2_000


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, 64-bit floats as bytes; null where a vector can't be compared."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [None if x is None else np.array(x, float) for x in batch.column("embedding").to_pylist()]
            usable = [x is not None and np.isfinite(x).all() and 0 < np.linalg.norm(x) < np.inf for x in rows]
            packed = [(x + 0.0).tobytes() if ok else None for x, ok in zip(rows, usable, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    columns = F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    return embeddings.select(*columns).mapInArrow(pack, "vec_id long, vector binary")


def bucketed(vectors: DataFrame, tables: int, bits: int) -> DataFrame:
    """Adds ``keys``, the vector's bucket in each table: the sides of ``bits`` random planes it is on."""

    def hash_(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(bits)
        for batch in batches:
            keys = []
            for packed in batch.column("vector"):
                vector = np.frombuffer(packed.as_py())
                keys.append((planes(len(vector), tables, bits) @ vector > 0).reshape(tables, bits) @ powers)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int32()))], [*batch.schema.names, "keys"])

    held: dict[int, np.ndarray] = {}

    def planes(dimensions: int, tables: int, bits: int) -> np.ndarray:
        if dimensions not in held:
            held[dimensions] = np.random.default_rng([5, dimensions]).standard_normal((tables * bits, dimensions))
        return held[dimensions]

    return vectors.mapInArrow(hash_, "vec_id long, copies long, vector binary, keys array<int>")


def links_in_block(group: pa.Table, least: float) -> pa.RecordBatch | None:
    """For the vectors of a block: a vector they are linked to over any steps, and their new links.

    A link counts in the first table where the two vectors share a bucket, and between two parts of
    a large bucket only in the block that compares these parts.
    """
    ids, copies = group.column("vec_id").to_numpy(), group.column("copies").to_numpy()
    vectors = np.stack([np.frombuffer(x.as_py()) for x in group.column("vector")])
    keys = np.array(group.column("keys").to_pylist(), np.int32)
    at, part, crossing = group.column("at")[0].as_py(), group.column("part").to_numpy(), group.column("crossing")[0].as_py()
    n_links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a, b in similar_pairs(vectors, least):
        new = np.ones(len(a), bool)
        if crossing:
            new &= part[a] != part[b]
        for t in range(at):
            new &= keys[a, t] != keys[b, t]
        a, b = a[new], b[new]
        n_links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else []
        for i, others in zip(a[starts], np.split(b, starts[1:]), strict=True) if len(a) else ():
            joined = np.unique(np.append(root[others], root[i]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    linked = np.flatnonzero(n_links)
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(n_links[linked])], ["a", "b", "n_links"])


def near_duplicate_vectors(embeddings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Every vector with its links, the other vectors at a cosine of at least ``least``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id reached by links) and ``kept``
    (whether that is its own). Vectors that are null, zero or not finite, or have a null component,
    link with nothing, and so do vectors of different length. Rows that repeat an id are vectors of their
    own, which share its component.

    Equal vectors are compared once and counted as often as they come. The others meet in hash
    tables of random planes, whose number makes up for pairs that a plane parts. Buckets above
    ``BLOCK_ROWS`` are compared in blocks, part by part. A group of m vectors that are alike but
    not equal costs m * m estimates, as its links are counted; they are never written out.
    """
    packed = checkpointed(distinct_vectors(embeddings))
    equal = checkpointed(packed.where("vector is not null and vec_id is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    bits = max(1, round(log2(max(1, equal.count()) / BUCKET_ROWS + 1)))
    tables = ceil(log(MISSED) / log(1 - (1 - acos(least) / pi) ** bits))
    keyed = checkpointed(bucketed(equal.selectExpr("first vec_id", "copies", "vector"), tables, bits))

    placed = keyed.select("*", F.posexplode("keys").alias("at", "bucket")).withColumn("size", F.octet_length("vector"))
    counts = placed.groupBy("at", "bucket", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    part = F.pmod(F.xxhash64("vec_id"), "parts")
    split = placed.join(counts, ["at", "bucket", "size"]).withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    block = F.xxhash64("at", "bucket", "size", F.least("part", "other"), F.greatest("part", "other"))
    # The part compared with itself has the other part's number, too: only blocks of two parts cross.
    blocks = split.select("vec_id", "copies", "vector", "keys", "at", "part", (F.col("part") != F.col("other")).alias("crossing"), block.alias("block"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "block"):
            yield links_in_block(group, least)

    found = checkpointed(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long, n_links long"))
    n_links = found.groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("others"))
    members = packed.where("vec_id is not null").join(equal, "vector")
    links = found.select("a", "b").unionByName(members.selectExpr("vec_id a", "first b"))
    components = connected_components(links).selectExpr("node vec_id", "component")
    rows = packed.join(equal, "vector", "left").join(n_links, "first", "left").join(components, "vec_id", "left")
    count = F.when(F.col("vec_id").isNotNull() & F.col("copies").isNotNull(), F.col("copies") - 1 + F.coalesce("others", F.lit(0))).otherwise(0)
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", count.cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings of a data folder."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
