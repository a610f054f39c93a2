"""Idempotent Parquet sinks for ``foreachBatch``.

Spark replays interrupted micro-batches, so a sink must write each batch only once. A batch is
written to a hidden staging directory and then renamed to ``[<label or day>=.../]batch=<id>``.
Nothing is ever overwritten, and any Parquet reader can read the table.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, unix_seconds
from pyspark.sql.types import LongType, StructType, TimestampType

from shopstream.functions.time import DAY
from shopstream.sinks.files import Files

# Partition column for time-partitioned tables.
EPOCH_DAY = "epoch_day"

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


class Table:
    """A directory of Parquet files with an explicit schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.files = Files(spark, path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        if not self.files.exists(self.path):
            return self.empty()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame that lets Spark optimize away joins and unions with it."""
        struct_df = self.spark.range(0).select(
            lit(None).cast(self.schema.toNullable()).alias("row")
        )
        return struct_df.select("row.*").limit(0)


class BatchTable(Table):
    """A table with idempotent appends keyed by batch ID.

    It can be partitioned by the ``label`` column or by day of the ``time`` column (a timestamp or
    epoch seconds). Files are sorted by the integer column ``sorted_by``, falling back to ``time``,
    and use small Parquet pages to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        label: str | None = None,
        time: str | None = None,
        sorted_by: str | None = None,
    ):
        if label and time:
            raise ValueError("a table is filed by a label or by time, not by both")
        super().__init__(spark, path, schema)
        self.label = label
        self.time = time
        self.sorted_by = sorted_by
        self._partition = EPOCH_DAY if time else label
        # Cache the output directories of batches written by this instance to avoid listing them.
        self._written: dict[int, list[str]] = {}

    @property
    def seconds(self) -> Column:
        """The ``time`` column in epoch seconds."""
        return unix_seconds(self.time) if self._has_timestamps else col(self.time)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed, even if it was empty."""
        return self.files.exists(self._committed(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the IDs of all committed batches."""
        return [
            int(path.rpartition("/")[2])
            for path in self.files.glob(self._committed("*"))
        ]

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        df = df.select(self.schema.names)
        if self.has(batch_id):
            # A stateful stream only commits its state once the batch has been fully consumed.
            df.write.format("noop").mode("append").save()
        else:
            self.files.move(self._draft(df), self._committed(batch_id))
            self._written[batch_id] = []
        self.complete(batch_id)
        return self.read_batch(batch_id)

    def complete(self, batch_id: int) -> bool:
        """Publish pending batch data, e.g. after a restart, and return whether it was committed."""
        pending_dir = f"{self._committed(batch_id)}/rows"
        for directory in filter(self.files.exists, self._partitions(pending_dir)):
            parent = (
                f"{self.path}/{directory.rpartition('/')[2]}"
                if self._partition
                else self.path
            )
            self.files.move(directory, f"{parent}/batch={batch_id}")
            self._written.get(batch_id, []).append(f"{parent}/batch={batch_id}")
        return self.has(batch_id)

    def discard(self, batch_id: int) -> None:
        """Delete a batch if this instance wrote it. The batch must have no remaining readers."""
        for path in (*self._written.pop(batch_id, []), self._committed(batch_id)):
            self.files.discard(path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it does not exist."""
        if batch_id in self._written:
            return self._load(self.path, self._written[batch_id]).drop("batch")
        return self._read_batches([batch_id], self._partitions(self.path)).drop("batch")

    def read_with_batch(self) -> DataFrame:
        """Read all batches, including the ``batch`` ID column."""
        return self._load(self.path, [self.path] if self._partitions(self.path) else [])

    @property
    def _has_timestamps(self) -> bool:
        return isinstance(self.schema[self.time].dataType, TimestampType)

    def _committed(self, batch_id: int | str) -> str:
        return f"{self.path}/_committed/{batch_id}"

    def _draft(self, df: DataFrame) -> str:
        """Write ``df`` to ``rows/`` under a new staging directory and return that directory."""
        if self.time:
            df = df.withColumn(EPOCH_DAY, floor(self.seconds / DAY))
        if sort_col := self.sorted_by or self.time:
            df = df.sortWithinPartitions(*filter(None, [self._partition, sort_col]))
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        writer = df.write.options(**_SMALL_PAGE_OPTIONS) if sort_col else df.write
        writer.parquet(f"{staging_dir}/rows", partitionBy=self._partition)
        return staging_dir

    def _partitions(self, directory: str) -> list[str]:
        return (
            self.files.glob(f"{directory}/{self._partition}=*")
            if self._partition
            else [directory]
        )

    def _read_batches(
        self, batch_ids: Sequence[int], partitions: Sequence[str]
    ) -> DataFrame:
        batch_glob = "{" + ",".join(map(str, batch_ids)) + "}"
        matches = [
            self.files.glob(f"{directory}/batch={batch_glob}")
            for directory in partitions
            if batch_ids
        ]
        return self._load(self.path, [path for paths in matches for path in paths])

    def _load(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        """Read the given directories under ``base_path``, including the ``batch`` ID column."""
        if not paths:
            return self.empty().withColumn("batch", lit(None).cast("long"))
        schema = StructType(list(self.schema)).add("batch", LongType())
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).select(schema.names)


class BatchStateStore(BatchTable):
    """A table that persists state between micro-batches.

    Only the latest batch can be replayed, so only the last two batches are retained.
    """

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently, delete obsolete state and return the batch's stored rows."""
        stored_df = super().append(df, batch_id)
        self.discard(batch_id - 2)
        return stored_df
