"""Writing and reading the jobs' own tables (Parquet folders under a shared root).

Writes go to paths, so the same code runs on any cluster file system; ``publish``
gives a written table a name in the catalog. A table is replaced whole by ``overwrite``; ``overwrite_evolving``
also keeps columns that only the previous version had; ``append_evolving``
adds a batch whose columns may differ from earlier batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a table: a data file outside the folders of unfinished writes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    folders = [p]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.getPath().getName().startswith(("_", ".")):
                continue
            if status.isFile():
                return True
            folders.append(status.getPath())
    return False


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to its end, as its ``_SUCCESS`` file tells."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def latest_version(spark: SparkSession, path: str) -> int:
    """The highest ``version=N`` under ``path`` whose write ran to its end; -1 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    versions = [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]
    return max((v for v in versions if finished(spark, join_path(path, f"version={v}"))), default=-1)


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when a file in these folders is added, removed or written again.

    The executors list the files and reduce names, sizes and times to one row; no content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(file)).first()
    return f"{count}-{int(total or 0) % 2**64:016x}"


def publish(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Names the Parquet table at ``path`` as the view ``database.name`` of the session's catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    location = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{location}`")


def publish_versions(spark: SparkSession, database: str, name: str, path: str, version: int) -> None:
    """Names a table whose versions hold only the months they changed, as it stood at ``version``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    source = f"parquet.`{path.replace('`', '``')}` WHERE version <= {version}"
    newest = f"SELECT month, max(version) FROM {source} GROUP BY month"
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * EXCEPT (version, month) FROM {source} AND (month, version) IN ({newest})")


def overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replaces the table at ``path`` with ``df``."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replaces only the partitions present in ``df``; other partitions are untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    r = spark.read
    if merge_schema:
        r = r.option("mergeSchema", "true")
    return r.parquet(path)


def overwrite_evolving(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replaces the rows of a table and keeps the union of old and new columns.

    The old schema is read from the footers only (no rows), so the new
    version never reads the files it replaces.
    """
    if exists(spark, path):
        old = spark.read.parquet(path).schema
        missing = [f for f in old.fields if f.name not in df.columns]
        for f in missing:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    overwrite(df, path)


def create(df: DataFrame, name: str, path: str) -> None:
    """Creates the catalog table ``name`` with these rows at ``path``, in place of an earlier one."""
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    df.write.mode("overwrite").option("path", path).saveAsTable(name)


def append_evolving(df: DataFrame, name: str) -> None:
    """Appends rows to a catalog table that may lack some of their columns, or have more.

    New columns are added to the table's own schema before the write. Every reader sees
    them from then on, with NULL in earlier rows, and needs no merging of file schemas.
    """
    spark = df.sparkSession
    known = set(spark.table(name).columns)
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in known]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
    fields = spark.table(name).schema.fields
    missing = F.lit(None)
    df.select(*[F.col(f.name) if f.name in df.columns else missing.cast(f.dataType).alias(f.name) for f in fields]).write.insertInto(name)


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
