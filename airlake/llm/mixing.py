"""Mixing the sources of a corpus to target weights, in shards of equal size."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from airlake.llm.common import checkpointed, table

#: Words in a block, the unit that shards draw.
BLOCK_WORDS = 1 << 16
#: Words in an output shard, about.
SHARD_WORDS = 1 << 22
#: Times that the mix may take a source, and so a document, at most.
MOST_PASSES = 3
#: Documents of a source whose sizes are added up together.
RUN_ROWS = 5_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class Draws:
    """What the mix takes from one source.

    The source's documents stand in a random order, as one long row of ``size`` words cut into
    ``blocks`` blocks. Draw ``i`` takes the block that comes at place ``i`` modulo ``blocks`` in the
    order of its pass. ``target`` words are taken in all; the last draw is cut to that.
    ``shard_ends`` has, for each shard, the draw after its last one.
    """

    size: int
    share: float
    target: int
    blocks: int
    shard_ends: np.ndarray
    seed: int

    def places(self, pass_: int, block: np.ndarray) -> np.ndarray:
        """The places of blocks in the order of a pass; the last block, mostly a short one, stays last."""
        full = self.blocks - 1
        if full < 2:
            return block
        rng = np.random.default_rng([self.seed, pass_])
        step = int(rng.integers(1, full))
        while gcd(step, full) > 1:
            step = step % full + 1
        start = int(rng.integers(full))
        moved = np.array([(int(b) * step + start) % full for b in block], np.int64)
        return np.where(block < full, moved, block)


def source_targets(sizes: np.ndarray, weights: np.ndarray, most: int = MOST_PASSES) -> np.ndarray:
    """Words to take from each source: the total shared by weight, but at most ``most`` times a source's size.

    What a source can't take is shared among the others by weight, until none is above its limit.
    """
    targets, free = np.zeros(len(sizes)), sizes > 0
    left = float(sizes.sum())
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > most * sizes)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = most * sizes[over]
        left -= float(targets[over].sum())
        free &= ~over
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many of each source's blocks every shard draws: a row per shard, whose sums add up to ``quotas``.

    The shards are halved again and again. Each time, the left half gets its part of the blocks as a
    random draw without replacement would deal them, and the right half the rest.
    """
    dealt = np.zeros((shards, len(quotas)), np.int64)
    halves = [(0, shards, np.asarray(quotas, np.int64))]
    while halves:
        low, high, counts = halves.pop()
        if high - low == 1:
            dealt[low] = counts
            continue
        middle = (low + high) // 2
        total = int(counts.sum())
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, total * (middle - low) // (high - low), method="marginals")
        halves += [(low, middle, left), (middle, high, counts - left)]
    return dealt


def planned_draws(sources: list[tuple[str | None, int]], weights: np.ndarray, block_words: int, shard_words: int, seed: int) -> dict[str | None, Draws]:
    """The draws of each source, from its name and words."""
    sizes = np.array([n for _, n in sources], np.int64)
    shares = source_targets(sizes, weights)
    targets = np.minimum(np.round(shares).astype(np.int64), MOST_PASSES * sizes)
    blocks = np.maximum(1, -(-sizes // block_words))
    passes, rest = np.divmod(targets, np.maximum(1, sizes))
    quotas = passes * blocks + -(-rest // block_words)
    shards = max(1, -(-int(targets.sum()) // shard_words))
    ends = split_quotas(quotas, shards, seed).cumsum(axis=0)
    return {name: Draws(int(sizes[i]), float(shares[i]), int(targets[i]), int(blocks[i]), ends[:, i], seed + i) for i, (name, _) in enumerate(sources)}


def taken_spans(start: int, size: int, draws: Draws, block_words: int) -> Iterator[tuple[int, int, int, int]]:
    """The parts of one document that the mix takes: pass, shard, first word and word after the last.

    ``start`` is the document's place among the words of its source.
    """
    passes, rest = divmod(draws.target, max(1, draws.size))
    block = np.arange(start // block_words, (start + size - 1) // block_words + 1)
    for pass_ in range(passes + (rest > 0)):
        place = draws.places(pass_, block)
        limit = np.full(len(block), block_words) if pass_ < passes else np.clip(rest - place * block_words, 0, block_words)
        shard = np.searchsorted(draws.shard_ends, pass_ * draws.blocks + place, side="right")
        first = np.maximum(block * block_words, start) - start
        last = np.minimum(block * block_words + limit, start + size) - start
        held: list[int] = []
        for s, a, b in zip(shard.tolist(), first.tolist(), last.tolist(), strict=True):
            if b <= a:
                continue
            if held and held[0] == s and held[2] == a:
                held[2] = b
                continue
            if held:
                yield pass_, *held
            held = [s, a, b]
        if held:
            yield pass_, *held


def mixed_spans(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The plan of a mix: its parts of documents, and the sizes it rests on.

    Sources weigh 1, 2, 3, 1, 2, 3 and so on in the order of their names by code point, with null
    last, and share as many words as the corpus has. No source is taken more than ``MOST_PASSES``
    times. The parts are ``row``, ``pass``, ``shard``, ``first_word`` and ``end_word``. The sizes
    are ``row``, ``doc_id``, ``digest`` (of the text), ``source``, ``size``, ``source_size`` and ``target``, a
    row per document, also for those without words. Runs with one seed agree. ``row`` numbers the
    documents within this plan, so null and repeated ids get parts of their own.

    Only one row per source reaches the driver. Sizes are added up in runs of some thousand
    documents, so a large source isn't one task's work.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    row, digest = F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("digest")
    sizes = checkpointed(docs.select(row, F.col("doc_id").cast("long"), digest, F.col("source").cast("string"), size.alias("size")))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    weights = np.arange(len(totals)) % 3 + 1.0
    draws = planned_draws([(r["source"], r["words"]) for r in totals], weights, block_words, shard_words, seed)

    plan = T.StructType().add("source", "string").add("source_size", "long").add("target", "double").add("runs", "long")
    rows = [(r["source"], r["words"], draws[r["source"]].share, r["rows"] // RUN_ROWS + 1) for r in totals]
    sources = sizes.sparkSession.createDataFrame(rows, plan)
    known = sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    order = F.xxhash64(F.lit(seed), "doc_id", "digest")
    placed = known.where("size > 0").withColumn("run", F.pmod(order, "runs")).withColumn("order", F.xxhash64(F.lit(seed + 1), "doc_id", "digest"))
    runs = placed.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    before = F.sum("run_size").over(Window.partitionBy("source").orderBy("run")) - F.col("run_size")
    runs = runs.select(F.col("source").alias("of"), F.col("run").alias("of_run"), before.alias("before"))
    within = Window.partitionBy("source", "run").orderBy("order", "doc_id", "digest", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("end", F.sum("size").over(within))
    placed = placed.join(runs, placed["source"].eqNullSafe(runs["of"]) & (placed["run"] == runs["of_run"]))

    def take(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            names = [None if pd.isna(x) else x for x in frame["source"]]
            found = [
                (i, *span)
                for i, name, start, size in zip(frame["row"], names, frame["start"], frame["size"], strict=True)
                for span in taken_spans(start, size, draws[name], block_words)
            ]
            yield pd.DataFrame(found, columns=["row", "pass", "shard", "first_word", "end_word"])

    spans = placed.select("row", "source", (F.col("before") + F.col("end") - F.col("size")).alias("start"), "size")
    return spans.mapInPandas(take, "row long, pass int, shard int, first_word long, end_word long"), known.drop("runs")


def part_of_text(text: str, first: int, end: int) -> str:
    """The words of a text from number ``first`` up to ``end``, with the white space between them."""
    start = stop = 0
    for i, word in enumerate(WORD.finditer(text)):
        if i == first:
            start = word.start()
        if i == end - 1:
            stop = word.end()
            break
    return text[start:stop]


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: the columns of ``docs``, with a row for each part of a document that is taken.

    A document that is taken whole keeps its text as it is. A document can come out up to
    ``MOST_PASSES`` times, and those without words don't. Each shard is one partition, in random order.
    Parts find their document again by id (null is an id, too), source and text. Rows that agree in
    these stand for each other: each part is taken from one of them.
    """
    spans, sizes = mixed_spans(docs, seed=seed)
    key = ["doc_id", "source", "digest"]
    spans = checkpointed(spans.join(sizes.select("row", *key, "size"), "row").drop("row"))
    spans = spans.withColumnsRenamed({c: f"{c} of part" for c in spans.columns})
    part = {c.removesuffix(" of part"): F.col(f"`{c}`") for c in spans.columns}

    @F.pandas_udf("string")
    def cut(text: pd.Series, first: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([part_of_text(*x) for x in zip(text, first, end, strict=True)])

    own = [F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("text")]
    once = docs.groupBy(*[c.alias(f"{k} of row") for k, c in zip(key, own, strict=True)]).agg(F.first(F.struct("*")).alias("row"))
    joined = once.join(spans, [F.col(f"`{k} of row`").eqNullSafe(part[k]) for k in key]).select("row.*", *part.values())
    whole = part["end_word"] - part["first_word"] == part["size"]
    parts = joined.where(~whole).withColumn("text", cut("text", part["first_word"], part["end_word"]))
    if "n_chars" in docs.columns:
        parts = parts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    order = F.xxhash64(F.lit(seed), part["doc_id"], part["digest"], part["pass"], part["first_word"])
    mixed = joined.where(whole).unionByName(parts)
    return mixed.repartition(part["shard"]).sortWithinPartitions(part["shard"], order).select(*docs.columns)


def taken_words(docs: DataFrame) -> DataFrame:
    """How much of every document the mix takes.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target`` (words to take from its
    source) and ``taken`` (words taken from it, repeats counted), a row for each row of ``docs``. A null
    text has no words.
    """
    spans, sizes = mixed_spans(docs)
    taken = spans.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return sizes.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents of a data folder."""
    return taken_words(table(spark, data_dir, "documents"))
