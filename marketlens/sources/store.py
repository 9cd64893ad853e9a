"""Stored tables: immutable Parquet folders under one root plus an append-only commit log.

Plain Parquet has no ``MERGE``, and a job must never overwrite a folder that its
own plan is still reading.  Each write therefore goes to a fresh folder
``<root>/<table>/version=<N>`` and becomes visible only with a commit record under
``<root>/_log``.  A record may replace a whole table or only some of its dates, so
a small batch writes the dates it touches and the others stay where they are.  A
batch that updates several tables commits all of them or none; a failed job leaves
an uncommitted folder that the next attempt overwrites.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import shared_dir

LOG_SCHEMA = ("table string, version bigint, whole boolean, replaced array<string>, written array<string>, "
              "columns string, built_from string, batch_id bigint")
PARTITION_COLUMN = "snapshot_date"
COMPRESSION = "zstd"  # prices and JSON text take a third less room than with Spark's default
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # the folder name Spark gives to NULL partition values


def default_root(spark: SparkSession, name: str) -> str:
    """A folder for stored tables under the cluster's shared checkpoint folder.

    The session setting ``marketlens.namespace`` (default ``default``) keeps
    separate deployments, or separate test runs, apart.
    """
    namespace = spark.conf.get("marketlens.namespace", "default")
    return f"{shared_dir(spark)}/marketlens/{namespace}/{name}"


@dataclass(frozen=True)
class Staged:
    """A written but not yet visible change of one table.

    ``replaced`` lists the date folders it supplies or clears (all of them if
    ``whole``), ``written`` those that hold files.
    """

    version: int
    path: str
    whole: bool
    replaced: list[str]
    written: list[str]
    schema: StructType
    built_from: str | None = None


def date_folder(column: str = PARTITION_COLUMN) -> Column:
    """Name of the folder that holds a row of a date-partitioned table."""
    return F.concat(F.lit(f"{column}="), F.coalesce(F.col(column).cast("string"), F.lit(NO_DATE)))


def date_folders(df: DataFrame, column: str = PARTITION_COLUMN) -> list[str]:
    """The distinct date folders of the rows: one short text per day."""
    return [r[0] for r in df.select(date_folder(column)).distinct().collect()]


@contextmanager
def open_date_files(spark: SparkSession, most: int = 32) -> Iterator[None]:
    """Lets a writing task keep the files of several dates open, so that it need not sort its rows by date first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class TableStore:
    """Versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _state(self, name: str) -> tuple[int, str | None, StructType, dict[str, int]] | None:
        """Newest version of a table, what it was built from, its columns, and the version of each date folder."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log").where(F.col("table") == name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        # A NULL folder stands for the table itself; the other rows are one per date.
        each = log.select("*", F.explode(F.concat("replaced", F.array(F.lit(None).cast("string")))).alias("folder"))
        table = F.col("folder").isNull()
        newest = each.groupBy("folder").agg(
            F.max_by(F.struct("version", F.array_contains("written", F.col("folder")).alias("filled"), "built_from",
                              F.when(table, F.col("columns")).alias("columns")), "version").alias("last"),
            F.max(F.when(F.col("whole"), F.col("version"))).alias("base")).collect()
        if not newest:
            return None
        head = next(r for r in newest if r.folder is None)
        folders = {r.folder: r.last.version for r in newest if r.last.filled and r.last.version >= head.base}
        return head.last.version, head.last.built_from, StructType.fromJson(json.loads(head.last.columns)), folders

    def last(self, name: str) -> tuple[int, str | None]:
        """Newest committed version of a table (0 if there is none) and what it was built from."""
        state = self._state(name)
        return state[:2] if state else (0, None)

    def exists(self, name: str) -> bool:
        return self.last(name)[0] > 0

    def read(self, name: str) -> DataFrame:
        found = self.read_or_none(name)
        if found is None:
            raise KeyError(f"no committed version of table {name!r} under {self.root}")
        return found

    def read_or_none(self, name: str) -> DataFrame | None:
        """The committed table: each date from the newest version that replaced it."""
        state = self._state(name)
        if state is None:
            return None
        _, _, columns, folders = state
        return self._read(name, [f"{self.root}/{name}/version={version}/{folder}".rstrip("/")
                                 for folder, version in sorted(folders.items())], columns)

    def read_staged(self, name: str, staged: Staged) -> DataFrame:
        """What a staged change wrote, to build further tables from it instead of recomputing."""
        return self._read(name, [f"{staged.path}/{folder}".rstrip("/") for folder in staged.written], staged.schema)

    def _read(self, name: str, places: list[str], schema: StructType) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*places)
                .select(*schema.names))

    def stage(self, name: str, df: DataFrame, partition_by: str | None = None, folders: list[str] | None = None,
              built_from: str | None = None, grouped: bool = False) -> Staged:
        """Writes ``df`` as the next version of ``name`` without making it visible.

        With ``folders``, ``df`` replaces only these date folders of the table.  With
        ``grouped``, rows of one date already lie together and are written where they are.
        """
        version = self.last(name)[0] + 1
        path = f"{self.root}/{name}/version={version}"
        if partition_by:
            # Let AQE size the files of each partition: small dates are merged,
            # a heavy date is split over several tasks.
            rows = df if grouped else df.hint("rebalance", partition_by)
            with open_date_files(self.spark):
                rows.write.mode("overwrite").partitionBy(partition_by).parquet(path, compression=COMPRESSION)
            files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
            written = sorted({file.rsplit("/", 2)[1] for file in files})
        else:
            df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
            written = [""]
        return Staged(version, path, folders is None, written if folders is None else folders, written, df.schema,
                      built_from)

    def commit(self, staged: dict[str, Staged], batch_id: int | None = None) -> None:
        """Makes every staged change visible with one commit record."""
        records = [(name, s.version, s.whole, s.replaced, s.written, s.schema.json(), s.built_from, batch_id)
                   for name, s in staged.items()]
        if records:
            self.spark.createDataFrame(records, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/_log")

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None, grouped: bool = False) -> DataFrame:
        """Drop-and-rebuild of one table; returns the stored table read back."""
        self.commit({name: self.stage(name, df, partition_by, grouped=grouped)})
        return self.read(name)

    def merge(self, name: str, news: DataFrame, keys: list[str], version: Column,
              partition_by: str | None = None, grouped: bool = False) -> Staged | None:
        """Stages the keyed upsert of ``news`` (see :func:`newer_rows`); None if there is nothing new.

        ``partition_by`` must be derived from key columns, so that a key never spans
        two dates; then only the dates of ``news`` are read and written.  ``grouped``
        says how ``news`` lies (see :meth:`stage`), which matters for a first load.
        """
        current = self.read_or_none(name)
        if current is None:
            return self.stage(name, news, partition_by, grouped=grouped)
        folders = None
        if partition_by:
            folders = date_folders(news, partition_by)
            current = current.where(date_folder(partition_by).isin(folders))
        if news.isEmpty():
            return None
        return self.stage(name, upsert(current, news.select(*current.columns), keys, [version.desc()]), partition_by,
                          folders)


def newer_rows(current: DataFrame | None, batch: DataFrame, keys: list[str], version: Column) -> DataFrame:
    """The greatest ``version`` of each key in ``batch``, without those the stored table already has or surpasses."""
    best = upsert(None, batch, keys, [version.desc()])
    if current is None:
        return best
    stored = current.select(*keys, version.alias("_stored"))
    return best.join(stored, keys, "left").where(F.col("_stored").isNull() | (version > F.col("_stored"))) \
        .select(*best.columns)


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str],
           order: list[Column]) -> DataFrame:
    """Keyed upsert: new keys are inserted; on a key present in both, the row first in
    ``order`` wins (every column taken from it); other rows stay as they are.

    Repeated keys inside the batch are resolved the same way, so replaying a batch
    changes nothing.  Spark plans the pick as a grouped limit before the shuffle.
    """
    rows = batch if target is None else target.unionByName(batch)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (rows.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row, or with a NULL part, with their row count ``n``."""
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") > 1) | any_null))


def assert_unique_key(df: DataFrame, keys: list[str], table: str) -> None:
    """Fail the job when a stored table's key repeats or is NULL.

    Equal keys have equal hashes, so the much longer keys are only compared if a hash repeats.
    """
    filled = reduce(and_, [F.col(k).isNotNull() for k in keys])
    hashes = df.select(F.when(filled, F.xxhash64(*keys)).alias("hash"))
    if not key_violations(hashes, ["hash"]).isEmpty() and not key_violations(df, keys).isEmpty():
        raise ValueError(f"table {table}: key {keys} is not unique and non-null")


def as_text(df: DataFrame, renames: dict[str, str] | None = None,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Every column as text: nested values as JSON, the rest cast to string.

    Columns named in ``keep`` are carried with their own type.
    """
    renames = renames or {}
    cols = []
    for f in df.schema.fields:
        if f.name in keep:
            cols.append(F.col(f.name))
            continue
        name = renames.get(f.name, f.name)
        if f.dataType.typeName() in ("array", "map", "struct"):
            cols.append(F.to_json(F.col(f.name)).alias(name))
        else:
            cols.append(F.col(f.name).cast("string").alias(name))
    return df.select(*cols)
