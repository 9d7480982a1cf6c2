"""How likely documents are, each word given its neighbours on both sides."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import checkpointed, table
from airlake.llm.window_network import WINDOW, WindowNetwork

#: A word has a token of its own from the square root of the number of all words, divided by OWN, and
#: tasks know its count from that root divided by LISTED. Both vocabularies grow with the texts.
OWN = 10
LISTED = 100
#: One word in so many is masked for training, and rounds of training on different documents.
MASKED = 8
ROUNDS = 2
#: Weights that are averaged together.
BLOCK = 1 << 16


class Vocabulary:
    """Numbers for words: 0 for those not listed, then the words with a token of their own, the edge of a text, and the other listed words.

    The words without a token of their own share token 0, each with its part of their occurrences.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, total: int):
        own = int((counts >= isqrt(total) / OWN).sum())
        self.edge = own + 1
        self.numbers = {word: i + 1 + (i >= own) for i, word in enumerate(words)}
        rest = total - int(counts[:own].sum())
        self.token_counts = np.append(rest, counts[:own])
        self.shares = np.concatenate([[-np.log(max(1, rest))], np.zeros(own + 1), np.log(counts[own:] / max(1, rest))])

    def stream(self, texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """The numbers of the texts' words in one row with edges between them, the places of the words, each text's number of words, and the words."""
        edge = [self.edge] * max(WINDOW)
        row, counts, every = list(edge), [], []
        for text in texts:
            words = text.lower().split() if text else []
            row += map(self.numbers.get, words, repeat(0))
            row += edge
            every += words
            counts.append(len(words))
        row = np.array(row, np.int64)
        return row, np.flatnonzero(row != self.edge), np.array(counts, np.int64), every

    def tokens(self, row: np.ndarray) -> np.ndarray:
        """The network's tokens for a row of numbers."""
        return np.where(row > self.edge, 0, row)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts, in lower case from A to Z: ``word`` in UTF-8 and ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column("text"):
                counts.update((text.as_py() or b"").lower().split())
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def mean_weights(copies: pa.Table) -> pa.Table:
    """The mean of one block of weights over all copies, by the words each copy was trained on."""
    seen = copies.column("seen").to_numpy()
    total = sum(np.frombuffer(x.as_py(), np.float32) * float(n) for x, n in zip(copies.column("weights"), seen, strict=True))
    mean = (total / seen.sum()).astype(np.float32).tobytes()
    return pa.table({"block": copies.column("block")[:1], "weights": pa.array([mean], pa.binary())})


def trained_network(docs: DataFrame, vocabulary: Vocabulary) -> WindowNetwork:
    """A network trained on one word in ``MASKED`` of every document.

    In each round, every task trains a copy on its part of the round's documents, and the copies'
    weights are averaged by words, in Spark. Only one set of weights reaches the driver.
    """
    network = WindowNetwork(vocabulary.token_counts)
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)).alias("round"), F.col("text").cast("binary"))
    for round_ in range(ROUNDS):

        def train(batches: Iterable[pa.RecordBatch], flat: np.ndarray = network.flat) -> Iterator[pa.RecordBatch]:
            own, seen = WindowNetwork(vocabulary.token_counts, flat), 0
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    row, places, *_ = vocabulary.stream(x.as_py() for x in batch.column("text").slice(start, 500))
                    masked = np.random.default_rng(len(row)).permutation(places)[: -(-len(places) // MASKED)]
                    own.train(vocabulary.tokens(row), masked)
                    seen += len(masked)
            for block in range(0, len(flat) if seen else 0, BLOCK):
                yield pa.RecordBatch.from_pydict({"block": [block], "weights": [own.flat[block : block + BLOCK].tobytes()], "seen": [seen]})

        copies = texts.where(F.col("round") == round_).select("text").mapInArrow(train, "block long, weights binary, seen long")
        blocks = copies.groupBy("block").applyInArrow(mean_weights, "block long, weights binary").collect()
        if blocks:
            flat = np.frombuffer(b"".join(bytes(r["weights"]) for r in sorted(blocks, key=lambda r: r["block"])), np.float32)
            network = WindowNetwork(vocabulary.token_counts, flat)
    return network


def language_scores(docs: DataFrame) -> DataFrame:
    """Each document's pseudo-likelihood: ``doc_id``, ``n_words``, ``log_likelihood`` and ``per_word``.

    The first is the sum over all words of the logarithm of their probability given two words on
    either side; ``per_word`` is its mean. Rare words share a token, and each has the part of the
    token's probability that it has of the token's occurrences. Documents without words, or with a
    null text, have 0 and a null mean.
    """
    counts = checkpointed(word_counts(docs))
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = max(2, isqrt(total) // LISTED)
    listed = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    vocabulary = Vocabulary(listed.column("word").to_pylist(), listed.column("n").to_numpy(), total)
    network = trained_network(docs, vocabulary)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                row, places, n_words, words = vocabulary.stream(x.as_py() for x in part.column("text"))
                numbers = row[places]
                logs = network.log_probabilities(vocabulary.tokens(row), places) + vocabulary.shares[numbers]
                text = np.repeat(np.arange(len(n_words)), n_words)
                rare = np.flatnonzero(numbers == 0)
                ends = np.cumsum(np.bincount(text[rare], minlength=len(n_words)))
                unlisted = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array([words[i] for i in rare.tolist()], pa.binary()))
                columns = [part.column("doc_id"), pa.array(n_words), pa.array(np.bincount(text, logs, len(n_words))), unlisted]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "known", "unlisted"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    scored = texts.mapInArrow(score, "doc_id long, n_words long, known double, unlisted array<binary>")
    scored = checkpointed(scored.withColumn("row", F.monotonically_increasing_id()))
    # A word that occurs once adds the logarithm of 1, so only the others are looked up.
    repeated = counts.where((F.col("n") > 1) & (F.col("n") < least))
    more = scored.select("row", F.explode("unlisted").alias("word")).join(repeated, "word").groupBy("row").agg(F.sum(F.log("n")).alias("more"))
    summed = scored.join(more, "row", "left").select("doc_id", "n_words", (F.col("known") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood"))
    return summed.withColumn("per_word", F.expr("try_divide(log_likelihood, n_words)"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-likelihood of all documents of a data folder."""
    return language_scores(table(spark, data_dir, "documents"))
