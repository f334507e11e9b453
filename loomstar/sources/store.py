"""Sinks: staged tables and versioned warehouse tables on plain Parquet.

Parquet has no transactions, and overwriting a folder that is being read
empties it. So every write goes to a new folder and becomes visible only when
a small log row naming it is appended, last. A run that fails or is stopped
before its log row leaves the previous version current; re-running it writes a
fresh folder and then the log row.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir, shared_dir


# What a folder of staged rows is for, where others name their table.
STAGED = ""


class Folders:
    """The folders that one writer has made, which are the only ones it may remove."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: dict[str, str] = {}

    def new(self, parent: str, name: str, purpose: str) -> str:
        """A fresh folder's path, for the caller to write to."""
        path = f"{parent}/{name}-{uuid.uuid4().hex[:8]}"
        self.made[path] = purpose
        return path

    @contextmanager
    def cleared(self) -> Iterator[None]:
        """Remove what is staged meanwhile at the end, also after an error."""
        before = set(self.made)
        try:
            yield
        finally:
            for path in [p for p, purpose in self.made.items() if purpose == STAGED and p not in before]:
                self.remove(path)

    def remove(self, path: str, keep: frozenset[str] = frozenset()) -> None:
        """Remove a folder, or only its subfolders other than those named in ``keep``. One that is gone already is no error."""
        if path not in self.made:
            raise ValueError(f"not made by this writer: {path}")
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        if not keep:
            files.delete(folder, True)
            del self.made[path]
            return
        for child in files.listStatus(folder):
            if child.isDirectory() and child.getPath().getName() not in keep:
                files.delete(child.getPath(), True)


def stage(df: DataFrame, purpose: str, folders: Folders | None = None) -> DataFrame:
    """Write a DataFrame that several later steps read to the shared folder and
    read it back: it is computed once, and later plans start from a plain scan.

    With ``folders``, their owner can remove it later."""
    spark = df.sparkSession
    name = f"stage-{purpose}"
    path = new_work_dir(spark, name) if folders is None else folders.new(shared_dir(spark), name, STAGED)
    df.write.parquet(path)
    return spark.read.parquet(path)


def try_read(spark: SparkSession, path: str, schema: T.StructType | None = None, nested: bool = False) -> DataFrame | None:
    """A Parquet folder, or None when it does not exist yet; ``nested`` reads all files below it, whatever their folders."""
    try:
        reader = spark.read.option("recursiveFileLookup", str(nested).lower())
        reader = reader.schema(schema) if schema is not None else reader
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("part", T.StringType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("last_id", T.LongType(), True),
    T.StructField("table_rows", T.LongType(), True),
    T.StructField("batch_ts", T.TimestampType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
])


class Written(NamedTuple):
    """A written folder, with its rows and greatest id as counted after writing."""

    path: str | None
    rows: int
    last_id: int | None = None


# The current folders of each table by part; a table that isn't split has the single part None.
Snapshot = dict[str, dict[str | None, Written]]


class TableStore:
    """Versioned tables under one root folder.

    ``<root>/<table>/v<version>-<run>/`` holds each written version and
    ``<root>/_commits/`` is the log. A commit appends the rows of all its tables
    as one file, so they change together or not at all. Tables never committed
    fall back to ``seed`` (a folder of ``<table>.parquet`` files, such as the
    warehouse before the first load). Assumes one writer at a time.

    A large table can be split into parts, such as months. A commit then names
    only the parts that it wrote anew; the files of all others stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None,
                 schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self.schemas = schemas or {}
        self.folders = Folders(spark)

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame | None:
        return try_read(self.spark, self.log_path, COMMIT_SCHEMA)

    def current_paths(self) -> Snapshot:
        """What each committed table consists of: per part the latest folder since the table was last replaced."""
        log = self.commits()
        if log is None:
            return {}
        replaced = log.filter(F.col("part").isNull()).groupBy("table_name").agg(F.max("version").alias("base"))
        latest = (log.join(replaced, "table_name", "left").filter(F.col("version") >= F.coalesce("base", F.lit(0)))
                  .groupBy("table_name", "part").agg(F.max_by(F.struct("path", "rows", "last_id"), "version").alias("w")).collect())
        out: Snapshot = {r["table_name"]: {} for r in latest}
        for r in latest:
            if r["w"]["path"] is not None:
                out[r["table_name"]][r["part"]] = Written(*r["w"])
        return out

    def last_version(self) -> int:
        log = self.commits()
        if log is None:
            return 0
        value = log.agg(F.max("version")).first()[0]
        return int(value or 0)

    def read(self, table: str, parts: list[str] | None = None, snapshot: Snapshot | None = None) -> DataFrame | None:
        """The current version of a table, else its seed, else None.

        ``parts`` limits what is read of a table that is split.
        """
        schema = self.schemas.get(table)
        snapshot = self.current_paths() if snapshot is None else snapshot
        if table not in snapshot:
            return try_read(self.spark, f"{self.seed}/{table}.parquet", schema) if self.seed is not None else None
        paths = [w.path for part, w in snapshot[table].items() if part is None or parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def write(self, table: str, df: DataFrame, version: int, id_column: str | None = None) -> Written:
        """Write a table's next version to a fresh folder (not yet visible)."""
        path = self.folders.new(f"{self.root}/{table}", f"v{version}", table)
        df.write.mode("errorifexists").parquet(path)
        return Written(path, *self._counts(self.spark.read.schema(df.schema).parquet(path), id_column).first())

    @staticmethod
    def _counts(written: DataFrame, id_column: str | None, *group: str) -> DataFrame:
        """Rows and greatest id of what was written; reads at most the id column."""
        last = F.max(id_column) if id_column else F.lit(None).cast("long")
        return written.groupBy(*group).agg(F.count(F.lit(1)), last)

    def write_parts(self, table: str, df: DataFrame, version: int, part: Column,
                    id_column: str) -> dict[str, Written]:
        """Write some parts of a table anew, each to a fresh folder (not yet visible).

        ``part`` gives a row's part as text. A part too large for one task is written by several.
        """
        path = self.folders.new(f"{self.root}/{table}", f"v{version}", table)
        df.withColumn("part", part).hint("rebalance", "part").write.mode("errorifexists").partitionBy("part").parquet(path)
        schema = T.StructType([*df.schema.fields, T.StructField("part", T.StringType())])
        counts = self._counts(self.spark.read.schema(schema).parquet(path), id_column, "part").collect()
        return {r[0]: Written(f"{path}/part={r[0]}", r[1], r[2]) for r in counts}

    def commit(self, version: int, tables: dict[str, Written | dict[str, Written]], batch_ts: dt.datetime | None = None,
               replaced: tuple[str, ...] = ()) -> None:
        """Make written folders current by appending their log rows in one file.

        A ``Written`` replaces a whole table, a dictionary only the parts that it names, or
        the whole table too if ``replaced`` lists it. An empty dictionary with that empties the table.
        """
        now, before, rows = dt.datetime.now(dt.timezone.utc), self.current_paths(), []
        for name, written in sorted(tables.items()):
            if isinstance(written, Written):
                rows.append((version, name, None, *written, written.rows, batch_ts, now))
                continue
            kept = {} if name in replaced else before.get(name, {})
            total = sum(w.rows for w in {**kept, **written}.values())
            if name in replaced or not written:
                # A marker without a folder: it replaces the table, or only records the commit.
                rows.append((version, name, None if name in replaced else "", None, 0, None, total, batch_ts, now))
            rows += [(version, name, part, *w, total, batch_ts, now) for part, w in sorted(written.items())]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def stored(self, table: str) -> DataFrame | None:
        """The rows of all versions of a table that are still stored; None if it was never written."""
        return try_read(self.spark, f"{self.root}/{table}", self.schemas.get(table), nested=True)

    def remove_superseded(self, keep: tuple[str, ...] = ()) -> None:
        """Remove what this store wrote and no reader needs: replaced versions, staged rows and remains of failed writes.

        What the log names as current stays, and so do the log, all versions of the tables in
        ``keep``, and folders that other store objects wrote. A removal that was stopped can run
        again. No load may run at the same time, and frames read from older versions stop working.
        """
        current = {w.path for parts in self.current_paths().values() for w in parts.values()}
        parts: dict[str, set[str]] = {}
        for path in current:
            folder, name = path.rsplit("/", 1)
            parts.setdefault(folder, set()).add(name)
        for path, table in list(self.folders.made.items()):
            if path not in current and table not in keep:
                self.folders.remove(path, frozenset(parts.get(path, ())))
