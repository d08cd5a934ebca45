"""Layer tables on a shared file system, published whole or not at all.

Layout under the warehouse root, one folder per table::

    raw_weather/batch=<id>/date=<day>/part-*.parquet
    stg_apps/batch=<id>/part-*.parquet
    mart_weather_app_insights/version=<n>/part-*.parquet
    _staging/...            work in progress, invisible to readers
    _leases/                numbered files, the highest is the current writer's

An append writes its rows into ``_staging`` with the ordinary Parquet
writer (task retries and lost executors are handled by Spark's commit
protocol), then publishes them with a single directory rename into the
table.  Readers list only published ``batch=`` folders, so a stopped or
failed write leaves nothing visible and needs no cleanup; a rerun simply
writes a new batch.  Tables are read back with Spark's partition
discovery, so ``date`` filters prune whole folders.

Part of a table, or all of it, is replaced the same way: the new batch
holds a ``_replaced`` file that names the folders it stands for, and one
rename brings the new rows in and takes the old ones out.  Nothing is
deleted, so whoever has begun to read goes on with the old files.

The mart is versioned instead: every refresh publishes a complete new
version and readers take the highest one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.schemas import LAYER_TABLES, QUARANTINE_TABLES

MART_TABLE = "mart_weather_app_insights"
REPLACING = "-replacing"  # ends the name of a batch that stands for older folders


class Warehouse:
    """The layer tables of one deployment, rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        # Name of the batch each table's latest append published (None if it wrote nothing).
        self.last_batch: dict[str, str | None] = {}
        self.lease = None  # set while a refresh holds the warehouse; checked before publishing

    # -- file system helpers ------------------------------------------------
    def _p(self, path: str):
        return self._Path(path)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _children(self, path: str, prefix: str) -> list[str]:
        if not self._fs.exists(self._p(path)):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(self._p(path)) if s.isDirectory()]
        return sorted(n for n in names if n.startswith(prefix))

    @staticmethod
    def schema_of(table: str):
        """Declared schema of a table; None for an ad-hoc table, which keeps its rows' schema."""
        if table in LAYER_TABLES:
            return LAYER_TABLES[table][0]
        return QUARANTINE_TABLES.get(table)

    @staticmethod
    def partition_of(table: str):
        return LAYER_TABLES[table][2] if table in LAYER_TABLES else None

    # -- declaration ---------------------------------------------------------
    def create_tables(self) -> list[str]:
        """Create every layer and quarantine table folder that is absent; idempotent."""
        made = []
        for table in list(LAYER_TABLES) + list(QUARANTINE_TABLES):
            p = self._p(self.path(table))
            if not self._fs.exists(p):
                self._fs.mkdirs(p)
                made.append(table)
        return made

    def describe(self) -> DataFrame:
        """One row per declared table: name, key, partition column and schema."""
        rows = []
        for table, (schema, key, part) in LAYER_TABLES.items():
            rows.append((table, "layer", list(key), part, schema.simpleString(), self.path(table)))
        for table, schema in QUARANTINE_TABLES.items():
            rows.append((table, "quarantine", [], None, schema.simpleString(), self.path(table)))
        return self.spark.createDataFrame(
            rows, "table string, kind string, key array<string>, partitioned_by string, schema string, path string")

    # -- reads ---------------------------------------------------------------
    def batches(self, table: str) -> list[str]:
        return self._children(self.path(table), "batch=")

    def folders(self, table: str) -> list[str]:
        """Folders below the table's own that hold its rows now: whole batches, or single dates of one."""
        batches = self.batches(table)
        replaced = set()
        for batch in batches:
            if batch.endswith(REPLACING):
                replaced.update(self._lines(f"{self.path(table)}/{batch}/_replaced"))
        touched = {folder.split("/")[0] for folder in replaced}
        held = []
        for batch in batches:
            if batch not in touched:
                held.append(batch)
            elif batch not in replaced:
                held += [f"{batch}/{date}" for date in self._children(f"{self.path(table)}/{batch}", "date=")
                         if f"{batch}/{date}" not in replaced]
        return held

    def _write_lines(self, path: str, lines: list[str]) -> None:
        stream = self._fs.create(self._p(path))
        stream.write(bytearray("\n".join(lines).encode()))
        stream.close()

    def _lines(self, path: str) -> list[str]:
        stream = self._fs.open(self._p(path))
        try:
            return bytes(stream.readAllBytes()).decode().split("\n")
        finally:
            stream.close()

    def is_empty(self, table: str) -> bool:
        """Whether a table has no published rows; answered from the folder listing alone."""
        if table == MART_TABLE:
            return not self.versions()
        return not self.batches(table)

    def read(self, table: str) -> DataFrame:
        """All published rows of a table (the latest version for the mart)."""
        schema = self.schema_of(table)
        if table == MART_TABLE:
            versions = self.versions()
            if not versions:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(f"{self.path(table)}/{versions[-1]}")
        return self.read_folders(table, self.folders(table))

    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """Rows in some of a table's folders (see :meth:`folders`)."""
        schema = self.schema_of(table)
        if not folders:
            if schema is None:
                raise ValueError(f"ad-hoc table {table} has no rows yet")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.path(table))
        held = [f"{self.path(table)}/{folder}" for folder in folders]
        if schema is None:
            return reader.parquet(*held).drop("batch")
        return reader.schema(schema).parquet(*held).select(*[F.col(f.name) for f in schema.fields])

    def unread(self, source: str, target: str) -> tuple[list[str], str | None]:
        """Folders of ``source`` published since ``target`` was last derived from it, and the newest batch among all.

        An append to ``target`` that has seen everything up to a batch says
        so with ``through``; before the first one, everything is unread.
        """
        through = ""
        for batch in reversed(self.batches(target)):
            if self._fs.exists(self._p(note := f"{self.path(target)}/{batch}/_through")):
                through = self._lines(note)[0]
                break
        newest = self.batches(source)[-1:]
        return [f for f in self.folders(source) if f.split("/")[0] > through], newest[0] if newest else None

    def read_batch(self, table: str, batch: str) -> DataFrame:
        """Rows of one published batch (for example the one an append just wrote)."""
        path = f"{self.path(table)}/{batch}"
        schema = self.schema_of(table)
        reader = self.spark.read.option("basePath", path)
        df = (reader.schema(schema) if schema is not None else reader).parquet(path)
        return df if schema is None else df.select(*[F.col(f.name) for f in schema.fields])

    def versions(self, table: str = MART_TABLE) -> list[str]:
        names = self._children(self.path(table), "version=")
        return sorted(names, key=lambda n: int(n.split("=", 1)[1]))

    def has_batch(self, table: str, batch: str) -> bool:
        return self._fs.exists(self._p(f"{self.path(table)}/{batch}"))

    def read_snapshot(self, table: str, schema=None) -> DataFrame | None:
        """The latest complete version of a snapshot table, or None before the first one."""
        versions = self.versions(table)
        if not versions:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(f"{self.path(table)}/{versions[-1]}")

    def publish_snapshot(self, table: str, rows: DataFrame, source: str) -> bool:
        """Publish ``rows`` as the next version of a snapshot table.

        ``source`` names what they were made from; if the latest version
        names the same, nothing is written and the result is False.
        """
        versions = self.versions(table)
        if versions:
            note = f"{self.path(table)}/{versions[-1]}/_source"
            if self._fs.exists(self._p(note)) and self._lines(note) == [source]:
                return False
        staged = self._staging(table)
        rows.hint("rebalance").write.mode("errorifexists").parquet(staged)
        self._write_lines(f"{staged}/_source", [source])
        number = int(versions[-1].split("=", 1)[1]) + 1 if versions else 1
        self._publish(staged, f"{self.path(table)}/version={number}")
        return True

    # -- writes --------------------------------------------------------------
    @staticmethod
    def new_batch_id() -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def _staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:8]}"

    def _publish(self, staged: str, final: str) -> None:
        if self.lease is not None:
            self.lease.check()
        parent = self._p(final).getParent()
        if not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._p(staged), self._p(final)):
            raise RuntimeError(f"could not publish {staged} as {final}")

    def _count_staged(self, staged: str, schema) -> int:
        """Rows written to a staging folder, read back from the Parquet footers."""
        if not self._fs.exists(self._p(staged)):
            return 0
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        try:
            return reader.parquet(staged).count()
        except Exception as exc:  # an empty folder has no file to infer an ad-hoc schema from
            if "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return 0
            raise

    def append(self, table: str, rows: DataFrame, batch: str | None = None, known_rows: int | None = None,
               through: str | None = None) -> int:
        """Publish ``rows`` as one new batch of ``table``; returns the row count written.

        The rows are computed once, by the write; the count is then read
        from the written files' footers.  An empty result publishes
        nothing.  With a given ``batch`` name the append is idempotent: a
        batch that is already published is not written again (0 is
        returned).  ``known_rows`` is for small rows built on the driver
        (an audit row): they are written as they are, without a
        rebalancing shuffle or a read-back count.  ``through`` names the
        newest batch of the table that the rows were derived from.
        """
        if batch is not None and self.has_batch(table, batch):
            self.last_batch[table] = None
            return 0
        schema = self.schema_of(table)
        if schema is not None:
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        staged = self._staging(table)
        part = self.partition_of(table)
        # Rebalance before writing: adaptive execution merges small output
        # partitions and splits skewed ones, so each folder gets few,
        # reasonably sized files whatever the key distribution.
        if known_rows is None:
            rows = rows.hint("rebalance", part) if part else rows.hint("rebalance")
        writer = rows.write.mode("errorifexists")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(staged)
        n = self._count_staged(staged, schema) if known_rows is None else known_rows
        self.last_batch[table] = None
        if n > 0:
            if through is not None:
                self._write_lines(f"{staged}/_through", [through])
            batch = batch or f"batch={self.new_batch_id()}"
            self._publish(staged, f"{self.path(table)}/{batch}")
            self.last_batch[table] = batch
        return n

    def replace(self, table: str, rows: DataFrame, dates: list | None = None, tasks_fit: bool = False) -> int:
        """Publish ``rows`` in place of all rows of the table, or of those of the given dates; returns their count.

        ``rows`` must hold everything the table is to have for these
        dates.  Readers see the old rows or the new ones.  ``tasks_fit``
        says that the rows are already dealt out as files shall hold them.
        """
        part = "date" if dates is not None else self.partition_of(table)
        replaced = self.folders(table)
        if dates is not None:
            wanted = {f"date={date}" for date in dates}
            replaced = [dated for folder in replaced for dated in (
                [folder] if "/" in folder else
                [f"{folder}/{name}" for name in self._children(f"{self.path(table)}/{folder}", "date=")])
                if dated.split("/")[1] in wanted]
        schema = self.schema_of(table)
        if schema is not None:
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if not tasks_fit:
            rows = rows.hint("rebalance", part) if part else rows.hint("rebalance")
        staged = self._staging(table)
        writer = rows.write.mode("errorifexists")
        (writer.partitionBy(part) if part else writer).parquet(staged)
        self._write_lines(f"{staged}/_replaced", replaced)
        batch = f"batch={self.new_batch_id()}{REPLACING}"
        n = self._count_staged(staged, schema)
        self._publish(staged, f"{self.path(table)}/{batch}")
        self.last_batch[table] = batch
        return n

    def publish_version(self, table: str, rows: DataFrame) -> tuple[int, int]:
        """Publish ``rows`` as the next complete version; returns (version, row count)."""
        assert table == MART_TABLE
        schema = self.schema_of(table)
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        staged = self._staging(table)
        rows.hint("rebalance").write.mode("errorifexists").parquet(staged)
        n = self._count_staged(staged, schema)
        versions = self.versions()
        nxt = int(versions[-1].split("=", 1)[1]) + 1 if versions else 1
        self._publish(staged, f"{self.path(table)}/version={nxt}")
        return nxt, n
