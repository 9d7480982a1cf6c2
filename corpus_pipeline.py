"""From raw documents to token ids: filter, remove duplicates, mix the sources, encode.

Each stage takes the session, the documents that the stage before it kept, and the data folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from airlake.llm.common import table
from airlake.llm.exact_dedup import without_exact_duplicates
from airlake.llm.mixing import mixed_documents
from airlake.llm.ngram_join import one_of_each_group
from airlake.llm.piece_encoding import encoded_documents, read_model
from airlake.llm.quality import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text, white space aside."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most runs of five words."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes from each source the words that its weight asks for, repeating small sources."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns the texts into piece ids."""
    return encoded_documents(docs, read_model())


STAGES = [
    ("quality classifier", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result; each stage's rows are written to the shared checkpoint folder and reread."""
    folder = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.sql.warehouse.dir')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
