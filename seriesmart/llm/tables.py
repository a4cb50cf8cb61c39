"""Reading corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.sources.store import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `<data_dir>/<name>.parquet` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a fresh folder under `spark.checkpoint.dir` and return a scan of it.

    This cuts the lineage with data that outlives any executor, and gives later joins a
    plain scan whose shuffled partitions adaptive execution can split.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """`df` with its columns named c0, c1 and so on, so that an operator's own columns can't clash
    with them. `renamed` gives the names back."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def number_of(df: DataFrame, column: str) -> str:
    """The name that `numbered` gives a column."""
    return f"c{df.columns.index(column)}"


def renamed(names: list[str], *new: str) -> list[Column]:
    """The numbered columns under their own names; those that `new` ones replace are left out."""
    return [F.col(f"c{i}").alias(name) for i, name in enumerate(names) if name not in new]
