"""Writing result tables.

A table is written with Spark's overwrite mode: the committer publishes the
files and the ``_SUCCESS`` marker only when the whole job has succeeded, so a
job stopped part way never leaves a table that reads as complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def write_table(df: DataFrame, path: str) -> None:
    """Save ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in ``path``; none if there is no such folder."""
    p, fs = _hadoop_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    p, fs = _hadoop_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, SUCCESS_MARKER)
    return bool(fs.exists(marker))


def read_table_at(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`; refuses an incomplete one."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the table as read back: later work starts from the files."""
    write_table(df, path)
    return read_table_at(spark, path)
