"""Writing and reading the tables the jobs maintain.

Every write goes through Spark's output committer, so a table folder appears only when
its job has committed (Spark leaves a ``_SUCCESS`` marker). Tables that are replaced
as a whole are kept as numbered versions under one root; readers take the highest
committed version, so a job stopped half-way never exposes a partial table. Tables
partitioned by month are updated with dynamic partition overwrite, so a write replaces
only the months it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from brewlens.session import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    sep = "" if path.endswith("/") else "/"
    return path_exists(spark, f"{path}{sep}_SUCCESS")


def _join(root: str, name: str) -> str:
    return f"{root}{'' if root.endswith('/') else '/'}{name}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the highest committed version under ``root``, or None."""
    versions = [d for d in list_dirs(spark, root) if d.startswith("v") and d[1:].isdigit()]
    for v in sorted(versions, key=lambda d: int(d[1:]), reverse=True):
        p = _join(root, v)
        if committed(spark, p):
            return p
    return None


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version under ``root`` and return its path."""
    spark = df.sparkSession
    versions = [int(d[1:]) for d in list_dirs(spark, root) if d.startswith("v") and d[1:].isdigit()]
    path = _join(root, f"v{(max(versions) + 1 if versions else 1):06d}")
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_version(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def write_partitions(
    df: DataFrame, path: str, partition_by: tuple[str, ...], fmt: str = "parquet", overwrite: bool = True, rebalance: bool = True
) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it
    holds. With ``overwrite=False`` an existing folder is an error.

    Rows are first brought together by partition, and large partitions are split again, so
    the number of files follows the amount of data and a busy month has many writers. Callers
    that have done so at an earlier step, with fewer columns, pass ``rebalance=False``."""
    spark = df.sparkSession
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace the partitions written")
    df = df.hint("rebalance", *partition_by) if rebalance else df
    w = df.write.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic").mode("overwrite")
    if fmt == "csv":
        w = w.option("header", "true")
    w.format(fmt).save(path)


def add_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Add the rows of ``df`` to a partitioned folder; what is stored stays as it is. Each task
    writes its own rows, without a further shuffle, so ``df`` should come in few large tasks."""
    df.write.partitionBy(*partition_by).mode("append").parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned folder with a declared schema (partition columns included)
    and return the columns in the schema's order."""
    r = spark.read.schema(schema)
    if fmt == "csv":
        r = r.option("header", "true").option("mode", "FAILFAST")
    return r.format(fmt).load(path).select(*[f.name for f in schema.fields])
