"""Exact duplicates of texts by merging sorted runs of digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import SPACES, checkpointed, table

#: Runs that the rows are dealt to at first, and how many of them one round merges into one.
RUNS = 512
FAN_IN = 8


def text_digests(docs: DataFrame, *more: str) -> DataFrame:
    """One row per document: SHA-256 and length of its text without white space, and its code points.

    A null text counts as an empty one. Columns named in ``more`` are passed on.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", *more, F.translate(text, SPACES, "").alias("bare"), F.length(text).cast("long").alias("n_points")).select(
        "doc_id", *more, F.sha2("bare", 256).alias("text_sha256"), F.length("bare").cast("long").alias("n_bare"), "n_points"
    )


def merge_runs(digests: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """The document that stays, and the number of documents, for each text.

    Documents are dealt to ``runs`` runs by id, and each run is reduced to one row per digest.
    Every round then merges ``fan_in`` neighbouring runs, keeps the best document of equal digests
    and adds up their numbers, until one run is left. So the copies of one text, however many, meet
    in small portions. Digests are equal only together with the length of the text.
    """
    key = ["text_sha256", "n_bare"]
    best = F.max(F.struct("n_points", F.bitwise_not("doc_id").alias("not_id"))).alias("best")
    run = F.pmod(F.xxhash64("doc_id"), F.lit(runs))
    merged = digests.groupBy(run.alias("run"), *key).agg(best, F.count(F.lit(1)).alias("group_size"))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = merged.groupBy(F.floor(F.col("run") / fan_in).alias("run"), *key).agg(F.max("best").alias("best"), F.sum("group_size").alias("group_size"))
    return merged.select(*key, F.bitwise_not("best.not_id").alias("keep_id"), "best.n_points", "group_size")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays for its text.

    Texts are equal when they agree without white space; null counts as empty. The document with
    the most code points stays, then the one with the smallest ``doc_id``; a null id comes last.
    Rows that repeat an id share its decision. Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``; other columns of ``docs`` are not read.
    """
    digests = checkpointed(text_digests(docs))
    return digests.join(merge_runs(digests).drop("n_points"), ["text_sha256", "n_bare"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one row for each text, with all their columns.

    Rows are found again by id, text and length, so rows that share an id but not a text all stay.
    """
    stay = merge_runs(checkpointed(text_digests(docs)))
    rows = text_digests(docs.select("doc_id", "text", F.struct("*").alias("row")), "row")
    same = [rows["doc_id"].eqNullSafe(stay["keep_id"]), *(rows[c] == stay[c] for c in ("text_sha256", "n_bare", "n_points"))]
    return rows.join(stay, same, "left_semi").dropDuplicates(["text_sha256", "n_bare"]).select("row.*")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents of a data folder."""
    return exact_duplicates(table(spark, data_dir, "documents"))
