"""Stored tables: Parquet folders under one warehouse root.

A merge reads the stored rows of the partitions its changes touch, merges
them, cuts the lineage with a reliable checkpoint (in the session's shared
checkpoint folder) and overwrites only those partitions. Because the write
reads the checkpoint and not the table, a table is never overwritten by a
plan that is still reading it.

Tables that capture runs feed have a record beside them of what each run
said; a run that is ingested again replaces all it said before. After every
ingest, the dates that its runs speak of are merged anew from the record and
overwritten in the table, which has one folder a date. Readers read the
table alone.

A table without partitions is replaced as a whole: each write makes a new
version folder, and readers take the newest one that is complete. A write
that fails leaves the version before it in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.merges import FIRST, LAST, RESTORED_TIE, STORED_TIE, keyed_merge
from marquee.session import ensure_checkpoint_dir
from marquee.sinks.layouts import LAYOUTS

VERSION = "version-"
# Order in which runs apply, the ingest that a row came with, and the mark of the row that every run has in every ingest.
ORDER = "_order"
INGEST = "_ingest"
MARK = "_mark"
# In the order of a run's rows that share a key: the last of them counts, for kept values too.
NTH = "nth"
SAID = "_said"


class Warehouse:
    """Named Parquet tables under ``root`` (a shared folder on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}
        ensure_checkpoint_dir(spark)

    def _versions(self, table: str) -> list[str]:
        """Folders of the complete versions of an unpartitioned table, oldest first."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(table)}/{VERSION}*/_SUCCESS")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(found.getPath().getParent().toString() for found in files.globStatus(pattern) or [])

    def _next_version(self, table: str) -> int:
        done = self._versions(table)
        return int(done[-1].rpartition(VERSION)[2]) + 1 if done else 1

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame | None:
        """The stored table, or None when it has never been written."""
        try:
            return self.spark.read.parquet(*(self._versions(table)[-1:] or [self.path(table)]))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        # A partitioned table that has only been written without rows has no files to take a schema from.
        if table in self._schemas:
            return self.spark.createDataFrame([], self._schemas[table])
        return None

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = (), reads_table: bool = True
    ) -> None:
        """Replace the partitions present in ``rows`` (the whole table when unpartitioned).

        When ``rows`` is computed from the table itself (``reads_table``), it is
        first checkpointed so the overwrite never deletes its own input; a new
        version of an unpartitioned table has no such need.
        """
        self._schemas[table] = rows.schema
        if not partition_by:
            rows.write.mode("overwrite").parquet(f"{self.path(table)}/{VERSION}{self._next_version(table):010d}")
            return
        cut = rows.checkpoint(eager=True) if reads_table else rows
        # Few files a folder, and a large folder's rows over several tasks.
        writer = cut.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path(table))

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        update: Sequence[str],
        keep: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Keyed merge of ``changes`` (with order columns) into ``table``.

        Only the partitions that ``changes`` touch are read and rewritten.
        """
        stored = self.read(table)
        if stored is not None:
            for c in partition_by:
                stored = stored.withColumn(c, F.col(c).cast(changes.schema[c].dataType))
            if partition_by:
                touched = changes.select(*partition_by).distinct()
                stored = stored.join(touched, list(partition_by), "left_semi")
            # A run that is ingested again has the order it had before; what it says now wins.
            stored = stored.withColumns({
                FIRST: F.col(FIRST).withField("tie", F.lit(RESTORED_TIE)), LAST: F.col(LAST).withField("tie", F.lit(STORED_TIE)),
            })
        merged = keyed_merge(stored, changes, keys, update, keep)
        cols = [c for c in changes.columns if c not in (FIRST, LAST)] + [FIRST, LAST]
        self.write(table, merged.select(*cols), partition_by, reads_table=stored is not None)

    def put_runs(self, table: str, rows: DataFrame, runs: DataFrame) -> None:
        """Store what ``runs`` say about ``table`` (``rows``, with ``run_id``); it replaces what they said before."""
        marks = runs.select("run_id").distinct().withColumn(MARK, F.lit(True))
        marked = rows.withColumn(MARK, F.lit(False)).unionByName(marks, allowMissingColumns=True)
        self.write(table + SAID, marked.withColumn(INGEST, F.lit(self._next_version(table + SAID))))
        if table in LAYOUTS:
            self._merge_runs(table, runs)

    def _merge_runs(self, table: str, runs: DataFrame) -> None:
        """Bring ``table`` up to date with the record, on the dates of which ``runs`` speak now or spoke before."""
        keys, update, keep, folders = LAYOUTS[table]
        said = self.run_rows(table)
        gaps = None
        if folders:
            date = F.col(folders[0])
            record = self.spark.read.parquet(*self._versions(table + SAID)).where(~F.col(MARK))
            dates = record.join(runs.select("run_id"), "run_id", "left_semi").select(date).distinct()
            # As many values as the runs have calendar dates.
            touched = [r[0] for r in dates.collect()]
            if not touched:
                touched = [None]
            said = said.where(date.isin(*touched) | date.isNull())
            # A row without keys for each folder, so that a date with no rows left is overwritten too.
            gaps = record.where(date.isin(*touched)).select(*folders).distinct()
        first = F.col(ORDER).withField(NTH, -F.col(ORDER)[NTH]) if NTH in said.schema[ORDER].dataType.names else F.col(ORDER)
        merged = keyed_merge(None, said.withColumns({FIRST: first, LAST: F.col(ORDER)}), keys, update, keep).drop(FIRST, LAST)
        if folders:
            merged = merged.unionByName(gaps, allowMissingColumns=True)
        self.write(table, merged, folders, reads_table=False)

    def run_rows(self, table: str) -> DataFrame | None:
        """What all runs say about ``table``, with ``run_id``."""
        ingests = self._versions(table + SAID)
        if not ingests:
            return None
        stored = self.spark.read.parquet(*ingests)
        last = stored.where(MARK).groupBy("run_id").agg(F.max(INGEST).alias(INGEST))
        return stored.where(~F.col(MARK)).join(last, ["run_id", INGEST], "left_semi").drop(MARK, INGEST)

    def rows(self, table: str) -> DataFrame | None:
        """The table's current rows. Filters on its folders' columns leave the other folders unread."""
        stored = self.read(table)
        if stored is None:
            return None
        if table in LAYOUTS and LAYOUTS[table].folders:
            keys, _, _, folders = LAYOUTS[table]
            return stored.where(F.col(next(k for k in keys if k not in folders)).isNotNull())
        return stored.drop(FIRST, LAST)
