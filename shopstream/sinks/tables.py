"""Append-only and upsert tables for job output and state."""

from collections.abc import Sequence
from functools import reduce
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from shopstream.functions.ranges import Range, in_ranges
from shopstream.functions.time import DAY
from shopstream.operators.changes import initial_changelog
from shopstream.sinks.batches import EPOCH_DAY, BatchTable
from shopstream.sinks.files import Files

# Batch ID of the archive backfill, which precedes streaming batches 0, 1, 2 and so on.
ARCHIVE_BATCH = -1

# Number of batches per bundle at each compaction level. Each size divides the next.
BUNDLE_SIZES = (16, 256, 4096)

# Inclusive time range in epoch seconds.
Period = Range
END_OF_TIME = 2**43

# Metadata file that stores the schema and key of an ``UpsertTable``.
DESCRIPTION = "_table.json"


class AppendTable(BatchTable):
    """An append-only table with snapshot reads that stay consistent when a micro-batch is replayed.

    To limit small files in long-running jobs, consecutive batches are compacted into a hidden
    *bundle*, and consecutive bundles into a larger one that replaces them. Consumers may read the
    table incrementally, so the original batches are deleted only if ``is_state`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema,
        is_state: bool = False,
        **layout: str,
    ):
        super().__init__(spark, path, schema, **layout)
        self._is_state = is_state

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently and return its stored rows."""
        stored_df = super().append(rows, batch_id)
        first_batch_id = _get_compaction_start(batch_id)
        if first_batch_id < batch_id and not self.files.exists(self._bundle(batch_id)):
            compacted_df = self._in_few_files(
                self.condense(self.history(batch_id + 1, since=first_batch_id))
            )
            self.files.move(f"{self._draft(compacted_df)}/rows", self._bundle(batch_id))
        # Cleanup lags because a replay reads the snapshot from before its batch. Check the last two
        # IDs, since some tables use only every other one.
        for last_batch_id in (batch_id - 1, batch_id - 2):
            self._discard_replaced(last_batch_id)
        return stored_df

    def read(
        self, before: int | None = None, periods: Sequence[Period] | None = None
    ) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``.

        ``periods`` filters on the ``time`` column. Rows between the periods may also be returned.
        """
        return self.history(before, periods).drop("batch")

    def history(
        self,
        before: int | None = None,
        periods: Sequence[Period] | None = None,
        since: int = ARCHIVE_BATCH,
    ) -> DataFrame:
        """Like ``read``, but start at batch ``since`` and include each row's ``batch`` ID."""
        last_batch_id = (
            max(self.batch_ids(), default=since) if before is None else before - 1
        )
        batch_ids, bundle_paths = [], []
        while last_batch_id >= since:
            first_batch_id = _get_compaction_start(last_batch_id)
            if since <= first_batch_id < last_batch_id and self.files.exists(
                self._bundle(last_batch_id)
            ):
                bundle_paths += self._touched(self._bundle(last_batch_id), periods)
                last_batch_id = first_batch_id - 1
            else:
                batch_ids.append(last_batch_id)
                last_batch_id -= 1
        df = self._read_batches(batch_ids, self._touched(self.path, periods))
        if bundle_paths:
            df = df.union(self._load(f"{self.path}/_bundles", bundle_paths))
        return (
            df.filter(in_ranges(self.time, periods, self._has_timestamps))
            if periods
            else df
        )

    def condense(self, history_df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction (all of them by default)."""
        return history_df

    def _bundle(self, last_batch_id: int) -> str:
        return f"{self.path}/_bundles/last_batch={last_batch_id}"

    def _discard_replaced(self, last_batch_id: int) -> None:
        if (
            first_batch_id := _get_compaction_start(last_batch_id)
        ) == last_batch_id or not self.files.exists(self._bundle(last_batch_id)):
            return
        for batch_id in range(first_batch_id, last_batch_id):
            self.files.discard(self._bundle(batch_id))
        if self._is_state:
            # Keep a bundle's last batch until the next compaction to track the latest batch ID.
            has_previous_bundle = self.files.exists(self._bundle(first_batch_id - 1))
            for batch_id in range(first_batch_id - has_previous_bundle, last_batch_id):
                self.discard(batch_id)

    def _in_few_files(self, rows: DataFrame) -> DataFrame:
        if sort_columns := list(filter(None, [self.time, self.sorted_by])):
            return rows.repartitionByRange(*sort_columns, F.hash(*rows.columns))
        return rows.hint("rebalance")

    def _touched(self, directory: str, periods: Sequence[Period] | None) -> list[str]:
        def overlaps_periods(partition: str) -> bool:
            day = int(partition.rpartition("=")[2])
            return any(start // DAY <= day <= end // DAY for start, end in periods)

        return [
            part
            for part in self._partitions(directory)
            if periods is None or overlaps_periods(part)
        ]


class ChangeLog(AppendTable):
    """A changelog of upserts (``is_add`` true) and retractions (false) by ``key``.

    After compaction, ``history`` may omit superseded changes. Individual batches retain them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: list[str], **layout
    ):
        super().__init__(spark, path, f"is_add BOOLEAN, {schema}", **layout)
        self._row_in_place = list(
            dict.fromkeys(filter(None, [*key, self.label, self.time]))
        )

    def condense(self, history_df: DataFrame) -> DataFrame:
        """Keep the latest change for each combination of key, label and time."""
        return _get_latest_changes(history_df, self._row_in_place)


class UpsertTable:
    """A table with at most one current row per ``key``, backed by the changelog ``changes``.

    Consumers can read the changelog incrementally as a retract stream, or ``read`` a snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing table."""
        metadata = Files(spark, path).read_json(f"{path}/{DESCRIPTION}")
        self.path = path
        self.key: list[str] = metadata["key"]
        self.changes = ChangeLog(
            spark, path, metadata["schema"], self.key, **metadata["layout"]
        )

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, schema: str, key: Sequence[str], **layout
    ) -> Self:
        """Open a table, writing its metadata first if it does not exist."""
        metadata = {"schema": schema, "key": list(key), "layout": layout}
        Files(spark, path).keep_json(f"{path}/{DESCRIPTION}", metadata)
        return cls(spark, path)

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Insert or replace rows and return the stored rows."""
        return self.apply(initial_changelog(rows), batch_id).drop("is_add")

    def apply(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Append changes, at most one per key and ``is_add`` value, and return the stored rows."""
        return self.changes.append(changes_df, batch_id)

    def read(
        self, before: int | None = None, periods: Sequence[Period] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        history_df = self.changes.history(before, periods)
        if before is None and len(self.changes.batch_ids()) <= 1:
            return history_df.filter("is_add").drop("is_add", "batch")
        return self.current(history_df)

    def read_label(self, value: str) -> DataFrame:
        """Read the current rows for one label, scanning only that label's partition."""
        return self.current(
            self.changes.history().filter(col(self.changes.label) == value)
        )

    def current(self, history_df: DataFrame) -> DataFrame:
        """Return the latest row per key in the given history, excluding retracted keys."""
        return (
            _get_latest_changes(history_df, self.key)
            .filter("is_add")
            .drop("is_add", "batch")
        )


class LabeledTable:
    """A table partitioned by ``label``, with a separate ``UpsertTable`` and writer per label."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, label: str, schema: str, key: Sequence[str]) -> UpsertTable:
        """Open or create the partition for one label."""
        return UpsertTable.create(self.spark, f"{self.path}/label={label}", schema, key)

    def labels(self) -> list[str]:
        """List the labels that have a partition."""
        metadata_paths = Files(self.spark, self.path).glob(
            f"{self.path}/label=*/{DESCRIPTION}"
        )
        return [path.split("/")[-2].removeprefix("label=") for path in metadata_paths]

    def read(self) -> DataFrame:
        """Read the current rows for all labels."""
        partition_dfs = [
            UpsertTable(self.spark, f"{self.path}/label={label}")
            .read()
            .select(lit(label).alias("label"), "*")
            for label in self.labels()
        ]
        return reduce(DataFrame.union, partition_dfs)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any job output table, or of one of its label partitions."""
    fs, (parent, _, dir_name) = Files(spark, path), path.rstrip("/").rpartition("/")
    if fs.exists(f"{path}/{DESCRIPTION}"):
        return UpsertTable(spark, path).read()
    if fs.exists(f"{parent}/{DESCRIPTION}"):
        table, (column, _, value) = UpsertTable(spark, parent), dir_name.partition("=")
        if column == table.changes.label:
            return table.read_label(unquote(value))
    if (labeled_table := LabeledTable(spark, path)).labels():
        return labeled_table.read()
    return spark.read.parquet(path).drop(EPOCH_DAY)


def _get_latest_changes(history_df: DataFrame, key: Sequence[str]) -> DataFrame:
    newest_first = Window.partitionBy(*key).orderBy(desc("batch"), desc("is_add"))
    ranked_df = history_df.withColumn("_age", row_number().over(newest_first))
    return ranked_df.filter("_age = 1").drop("_age")


def _get_compaction_start(last_batch_id: int) -> int:
    """Return the start of the largest bundle ending at ``last_batch_id``, or that ID if none."""
    sizes = [
        size
        for size in BUNDLE_SIZES
        if last_batch_id > 0 and (last_batch_id + 1) % size == 0
    ]
    return last_batch_id + 1 - max(sizes, default=1)
