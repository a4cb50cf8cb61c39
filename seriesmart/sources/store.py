"""Sinks and scans for stored layers: catalog tables, keyed merge tables and CSV extracts.

Stored layers are Parquet tables in a catalog namespace, so a later layer reads the stored
layer below by name and the plan starts from a fresh scan instead of re-running the whole
lineage.

Tables that receive repeated batches (upserts, streams) are keyed tables: a merge rewrites
only the partitions that a batch touches, beside the old ones, and switches to them in one
step. The reduction is associative and idempotent, so replaying a batch after a lost
executor or a restart changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

DEFAULT_NAMESPACE = "seriesmart"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Point the SparkContext at the checkpoint root when the setting only lives in the conf."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


class Lake:
    """Stored layer tables: one catalog namespace of tables in one format (Parquet by default).

    Every version of a table is a new folder. Once it is complete, a record in the table's log
    names it, and the catalog table is pointed at it. Folders that a stopped write left behind
    are never read, and a session whose catalog is new finds each table through its log.
    """

    VERSION = "path string, run string, written timestamp"

    def __init__(self, spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, fmt: str = "parquet"):
        self.spark = spark
        self.namespace = namespace
        self.fmt = fmt

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def folder(self) -> str:
        """Where the namespace keeps its tables; creates the namespace if needed."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")
        info = {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE NAMESPACE {self.namespace}").collect()}
        return info["Location"].rstrip("/")

    def current(self, table: str) -> Row | None:
        """The newest complete version: its path, the run that wrote it and when."""
        return next(iter(self.versions(table)), None)

    def overwrite(self, df: DataFrame, table: str, run: str | None = None) -> DataFrame:
        """Replace a table with `df`, then return a fresh scan of the stored table."""
        folder = self.folder()
        path = f"{folder}/{table}-{uuid.uuid4().hex}"
        df.write.format(self.fmt).save(path)
        version = self.spark.range(1).select(
            F.lit(path).alias("path"), F.lit(run).cast("string").alias("run"), F.current_timestamp().alias("written"))
        version.coalesce(1).write.mode("append").json(f"{folder}/_versions/{table}")
        return self._point(table, path)

    def _point(self, table: str, path: str) -> DataFrame:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        return self.spark.catalog.createTable(self.name(table), path=path, source=self.fmt)

    def _location(self, table: str) -> str | None:
        """Where the catalog's table points."""
        if not self.spark.catalog.tableExists(self.name(table)):
            return None
        info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'").first()
        return info["data_type"] if info else None

    def versions(self, table: str) -> list[Row]:
        """All complete versions, newest first, as in `current`. A table has one for each rebuild."""
        log = f"{self.folder()}/_versions/{table}"
        try:
            return self.spark.read.schema(self.VERSION).json(log).orderBy(F.desc("written")).collect()
        except AnalysisException:
            return []

    def read(self, table: str, run: str | None = None) -> DataFrame:
        """The newest complete version, or the newest that `run` wrote. The log decides: the
        catalog is pointed anew if a write stopped before it could do so."""
        if run is not None:
            paths = [v["path"] for v in self.versions(table) if v["run"] == run]
            if not paths:
                raise ValueError(f"{self.name(table)} has no version of run {run}")
            return self.spark.read.format(self.fmt).load(paths[0])
        version = self.current(table)
        # Folder names are unique, so they tell versions apart however their paths are written.
        if version and (self._location(table) or "").rstrip("/").rsplit("/", 1)[-1] != version["path"].rsplit("/", 1)[-1]:
            return self._point(table, version["path"])
        return self.spark.table(self.name(table))


class KeyedTable:
    """A Parquet table that batches are merged into by key, with a version for each merge.

    Rows lie in coarse partitions, such as a year. A merge reads the partitions that its batch
    touches, reduces their rows with the batch and writes the result beside them, as a new run.
    One file added to the table's log then names the new run of all these partitions at once.
    Readers follow the log, so a merge that stops before that changes nothing, and repeating it
    is safe. Older runs stay readable as versions. One writer at a time may merge.
    """

    LOG = "version bigint, part string, run string"

    def __init__(self, spark: SparkSession, path: str, schema: str, parts: tuple[str, ...]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.parts = parts
        self._own_runs: set[str] = set()

    def _part(self) -> Column:
        value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        return F.concat_ws("/", *(F.concat(F.lit(f"{c}="), value(c)) for c in self.parts))

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.LOG).json(f"{self.path}/_log")
        except AnalysisException:
            return self.spark.createDataFrame([], self.LOG)

    def version(self) -> int:
        """The newest version; 0 before the first merge."""
        return self._log().agg(F.max("version")).first()[0] or 0

    def _runs(self, version: int | None = None) -> dict[str, str]:
        """The run that holds each partition, one entry for each partition of the table."""
        log = self._log() if version is None else self._log().where(F.col("version") <= version)
        newest = log.groupBy("part").agg(F.max_by("run", "version").alias("run"), F.max("version").alias("version"))
        return {r["part"]: r["run"] for r in newest.collect() if r["run"]}

    def _scan(self, runs: dict[str, str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, run string").option("basePath", f"{self.path}/data")
        return rows.parquet(*(f"{self.path}/data/run={run}/{part}" for part, run in sorted(runs.items()))).drop("run")

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of its newest version, or of the one asked for."""
        return self._scan(self._runs(version))

    def merge(
        self, updates: DataFrame, reduce: Callable[[DataFrame], DataFrame], keys: tuple[str, ...] | None = None,
        reduced: bool = False,
    ) -> None:
        """Merge a batch. `reduce` maps stored rows and batch rows to one row per key, whatever
        the order and number of merges.

        With `keys`, rows are dealt out once, in ranges of the partitions and keys. That serves
        both the reduction and the writing: each task writes a few neighbouring partitions.
        `reduced=True` says that the batch holds one row per key already: the first merge
        then stores it as it is, and later ones keep it, as it may be costly to compute twice.
        """
        runs = self._runs()
        own_cache = bool(runs) and reduced and not updates.is_cached
        batch = updates.persist() if own_cache else updates
        touched = {r["part"] for r in batch.select(self._part().alias("part")).distinct().collect()} if runs else set()
        merged = batch
        if touched & runs.keys():
            stored = self._scan({part: run for part, run in runs.items() if part in touched})
            merged = stored.unionByName(batch.select(*stored.columns))
        if keys and (merged is not batch or not reduced):
            merged = reduce(self._in_ranges(merged, keys))
        else:
            # Rows of a partition lie together, so a batch adds few files; adaptive execution gives
            # a large partition several writers.
            merged = (merged if merged is batch and reduced else reduce(merged)).hint("rebalance", *self.parts)
        run = uuid.uuid4().hex
        self._own_runs.add(run)
        folder = f"{self.path}/data/run={run}"
        merged.write.partitionBy(*self.parts).parquet(folder)
        if own_cache:
            batch.unpersist()
        written = self.spark.read.schema(self.schema).parquet(folder).select(self._part().alias("part")).distinct()
        written = {r["part"] for r in written.collect()}
        self._switch({part: run if part in written else None for part in touched | written})

    def _in_ranges(self, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """Rows dealt out by ranges of partition and key. Streams run without adaptive execution,
        so there the cluster's cores give the number of ranges."""
        order = [*self.parts, *(k for k in keys if k not in self.parts)]
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return rows.repartitionByRange(*order)
        return rows.repartitionByRange(self.spark.sparkContext.defaultParallelism, *order)

    def _switch(self, runs: dict[str, str | None]) -> None:
        """Make these runs the current ones of their partitions, as the next version. A single
        file says so, which appears as a whole."""
        if runs:
            version = self.version() + 1
            rows = self.spark.createDataFrame([(version, part, run) for part, run in runs.items()], self.LOG)
            rows.coalesce(1).write.mode("append").json(f"{self.path}/_log")

    def restore(self, version: int) -> None:
        """Put the table back to an earlier version, as a new version."""
        now, then = self._runs(), self._runs(version)
        self._switch({part: then.get(part) for part in now.keys() | then.keys() if now.get(part) != then.get(part)})

    def unused_folders(self) -> list[str]:
        """Folders of runs that no partition of the newest version needs. Only older versions
        read them, so they may go once nobody does."""
        used = set(self._runs().values())
        runs = self._log().select("run").where("run is not null").distinct().collect()
        return sorted(f"{self.path}/data/run={r['run']}" for r in runs if r["run"] not in used)

    def remove_unused(self) -> list[str]:
        """Delete those of the unused folders that this object wrote, and return them."""
        own = [f for f in self.unused_folders() if f.rsplit("=", 1)[1] in self._own_runs]
        for folder in own:
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        return own


def table_buckets(spark: SparkSession, path: str, requested: int | None = None) -> int:
    """The series-bucket count of the keyed table at `path`, fixed when the table is
    created and kept in its `_layout` entry (which Parquet readers skip), so every later
    batch partitions rows the same way whatever it asks for.

    Size it from the expected rows per year: about one bucket per few million rows.
    """
    layout = f"{path}/_layout"
    try:
        return int(spark.read.schema("buckets int").json(layout).first()["buckets"])
    except (AnalysisException, TypeError):
        buckets = max(1, int(requested or 1))
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("append").json(layout)
        return buckets


def series_bucket(buckets: int, series: str = "series_id") -> Column:
    """A stable bucket of a series id, for partitioning keyed tables by (year, bucket)."""
    return F.pmod(F.xxhash64(series), F.lit(buckets)).cast("int")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV extract: header row, ISO dates, no index column, empty field for NULL."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("nullValue", "")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
