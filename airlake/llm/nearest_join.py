"""Exact nearest neighbours by inner product, by a join of Voronoi cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm.common import checkpointed, hashed_sample, sorted_groups, table

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Neighbours of each query.
NEIGHBOURS = 5
#: Every vector whose id this divides is a query.
QUERY_STEP = 50

#: Cells of the data; and queries in a cell, about, with no more cells than ``MOST_QUERY_CELLS``.
DATA_CELLS = 256
CELL_QUERIES = 4_096
MOST_QUERY_CELLS = 1_024
#: Rows drawn beyond the pivots, as the size of a draw varies.
SPARE = 32
#: Vectors that one task compares with the queries of a cell.
BLOCK_ROWS = 32_768
#: Queries that are compared at a time.
TILE = 128


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale`` rounded down, as 64-bit floats in bytes.

    Vectors that are null or hold a null or a number that is not finite are left out. Rows that share
    an id count as one, with the greatest vector.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = [], []
            for vec_id, x in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
                if vec_id is not None and x is not None and None not in x and np.isfinite(x).all():
                    ids.append(vec_id)
                    vectors.append((np.floor(np.array(x, float) * scale) + 0.0).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())], ["vec_id", "vector"])

    columns = F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    packed = embeddings.select(*columns).mapInArrow(pack, "vec_id long, vector binary")
    return packed.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def matrix(vectors: Iterable[bytes | None], width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, packed in zip(out, vectors, strict=True):
        x = np.frombuffer(packed)
        row[: len(x)] = x
    return out


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; zeros stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def cells(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, and the distance to it."""
    nearest = ((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)
    return nearest, np.linalg.norm(vectors - pivots[nearest], axis=1)


def _pivots(vectors: DataFrame, most: int, width: int) -> np.ndarray:
    rows = hashed_sample(vectors, most + SPARE, "vec_id").select("vector").toArrow()
    return matrix(rows["vector"].to_pylist()[:most], width)


def _summaries(vectors: DataFrame, pivots: np.ndarray, of_queries: bool) -> tuple[np.ndarray, np.ndarray]:
    """The number of vectors in each cell, and its radius. Queries are compared by direction."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector").to_pylist(), pivots.shape[1])
            cell, distance = cells(directions(x) if of_queries else x, pivots)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(distance)], ["cell", "distance"])

    found = vectors.select("vector").mapInArrow(assign, "cell long, distance double")
    n, radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for cell, count, far in found.groupBy("cell").agg(F.count(F.lit(1)), F.max("distance")).collect():
        n[cell], radius[cell] = count, far
    return n, radius


def least_scores(pivots: np.ndarray, radius: np.ndarray, data_pivots: np.ndarray, data_radius: np.ndarray, n: np.ndarray, k: int) -> np.ndarray:
    """For each cell of queries, a score that the k best vectors of any of its directions reach.

    A direction within ``radius`` of its pivot scores a vector within ``data_radius`` of its own by at
    least the pivots' product less what these distances can take away.
    """
    away = radius[:, None] * np.linalg.norm(data_pivots, axis=1) + data_radius * (np.linalg.norm(pivots, axis=1) + radius)[:, None]
    least = pivots @ data_pivots.T - away
    order = np.argsort(-least, axis=1)
    enough = (np.cumsum(n[order], axis=1) >= k).argmax(axis=1)
    found = np.take_along_axis(least, order, axis=1)[np.arange(len(least)), enough]
    return np.where(n.sum() >= k, found, -np.inf)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, list[int]]]:
    """For each query its k best rows of ``data``, which is in the order of ``ids``, and their scores."""
    size = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * data.shape[1]
    if size >= 2**53:  # beyond what floats hold exactly
        queries, data = (np.array([[int(v) for v in row] for row in x], object) for x in (queries, data))
    for start in range(0, len(queries), TILE):
        for query_id, scores in zip(query_ids[start : start + TILE], queries[start : start + TILE] @ data.T, strict=True):
            others = ids != query_id
            allowed, scores = np.flatnonzero(others), scores[others]
            if len(scores) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                above = np.flatnonzero(scores > least)
                chosen = np.append(above, np.flatnonzero(scores == least)[: k - len(above)])
            else:
                chosen = np.arange(len(scores))
            yield int(query_id), ids[allowed[chosen]], [int(s) for s in scores[chosen]]


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, cell_queries: int = CELL_QUERIES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the greatest inner product with each query, but for the one with its own id.

    Both tables come from ``scaled_vectors``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query has fewer rows only if there are fewer vectors.
    Vectors of different length are compared as if the shorter ended in zeros. Scores are exact and
    must fit 64 bits.

    Queries are grouped by direction around pivots, and the data around pivots of their own. The
    numbers and radii of the cells give each group a score that its neighbours reach; a vector goes
    to the groups where it can reach that. Groups and data meet in blocks of bounded size, and the
    best of each block are ranked. Pivots only decide how much is compared, not what is found: data
    without any structure go to all groups.
    """
    width, total = vectors.agg(F.max(F.octet_length("vector")), F.count(F.lit(1))).first()
    n_queries, wide = queries.agg(F.count(F.lit(1)), F.max(F.octet_length("vector"))).first()
    if not total or not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, wide, 8) // 8
    pivots = directions(_pivots(queries, min(MOST_QUERY_CELLS, -(-n_queries // cell_queries)), width))
    data_pivots = _pivots(vectors, DATA_CELLS, width)
    in_cell, radius = _summaries(queries, pivots, of_queries=True)
    n, data_radius = _summaries(vectors, data_pivots, of_queries=False)
    least = least_scores(pivots, radius, data_pivots, data_radius, n, k + 1)
    parts, blocks = np.maximum(1, -(-in_cell // (2 * cell_queries))), -(-total // block_rows)

    def task(cell: int, part: int, block: int) -> int:
        return (int(cell) * int(parts.max()) + int(part)) * blocks + int(block)

    def place(batches: Iterable[pa.RecordBatch], is_query: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = matrix(batch.column("vector").to_pylist(), width), batch.column("vec_id").to_numpy()
            spread = batch.column("spread").to_numpy()
            if is_query:
                cell = cells(directions(x), pivots)[0]
                where = [[task(c, s % parts[c], b) for b in range(blocks)] for c, s in zip(cell, spread, strict=True)]
            else:
                most = x @ pivots.T + radius * np.linalg.norm(x, axis=1, keepdims=True)
                needed = (most >= least - 1e-6 * (1 + np.abs(least))) & (in_cell > 0)
                where = [[task(c, p, s % blocks) for c in np.flatnonzero(row) for p in range(parts[c])] for row, s in zip(needed, spread, strict=True)]
            kind = pa.array([is_query] * len(ids), pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), kind, pa.array(where, pa.list_(pa.int64()))], ["vec_id", "vector", "is_query", "tasks"])

    def placed(rows: DataFrame, is_query: bool) -> DataFrame:
        rows = rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)).alias("spread"))
        rows = rows.mapInArrow(lambda batches: place(batches, is_query), "vec_id long, vector binary, is_query boolean, tasks array<long>")
        return rows.select("vec_id", "vector", "is_query", F.explode("tasks").alias("task"))

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            ids, is_query = group.column("vec_id").to_numpy(), group.column("is_query").to_numpy()
            x = matrix(group.column("vector").to_pylist(), width)
            found = [(q, v, s) for q, best, scores in best_in_block(x[is_query], ids[is_query], x[~is_query], ids[~is_query], k) for v, s in zip(best.tolist(), scores, strict=True)]
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    met = placed(queries, True).unionByName(placed(vectors, False))
    best = met.repartition("task").sortWithinPartitions("task", "vec_id").mapInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every ``QUERY_STEP``-th embedding of a data folder among all others."""
    vectors = checkpointed(scaled_vectors(table(spark, data_dir, "embeddings")))
    return nearest_neighbours(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
