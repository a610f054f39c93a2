"""Shared streaming infrastructure: inputs, quarantine, output tables, checkpoints and triggers."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, is_dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shopstream.plans.settings import clone_session
from shopstream.plans.sizing import with_small_tasks
from shopstream.sinks.batches import BatchStateStore, Table
from shopstream.sinks.files import Files
from shopstream.sinks.tables import AppendTable, UpsertTable
from shopstream.sources.archive import stream_files
from shopstream.sources.feeds import Feed, parse_lines, rejects
from shopstream.sources.text import add_line_numbers, stream_text

log = logging.getLogger(__name__)

Step = Callable[[DataFrame, int], Any]

# Partition columns come last, matching Spark's column order for a partitioned source directory.
LINES_SCHEMA = "seq BIGINT, line STRING, feed STRING, batch BIGINT"

ROWS_PER_STEP = 500_000_000

# Bump whenever the semantics of stored state change, so no job resumes from incompatible state.
_LAYOUT_VERSION = 2

_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}
# Keeps streaming state off-heap, unless the session config overrides these settings.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Runner:
    """Runs the streaming queries of one job, with all tables and checkpoints under ``output``.

    Use it as a context manager. On exit, it blocks until all available input is processed or, with
    ``trigger_s``, keeps polling at that interval. Running a job again with the same ``output``
    resumes it. Set ``text_input`` if log lines arrive as plain-text files rather than as a Parquet
    table of ``seq``, ``feed`` and ``line``. Jobs that process rows in arrival order commit after
    about ``rows_per_step`` rows; see ``streaming.clock``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        trigger_s: int | None = None,
        files_per_batch: int | None = None,
        rows_per_step: int = ROWS_PER_STEP,
        text_input: bool = False,
    ):
        self.spark = spark
        # Streaming queries start from a separate session because its config changes per query.
        self.streams = clone_session(spark)
        self.output = output.rstrip("/")
        self.files = Files(spark, self.output)
        self.queries: list[StreamingQuery] = []
        self.files_per_batch = files_per_batch
        self.rows_per_step = rows_per_step
        self._trigger_s = trigger_s
        self._text_input = text_input
        self._last_steps: list[Callable[[], None]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self.wait()
                for callback in [] if self.is_continuous else self._last_steps:
                    callback()
        finally:
            self.stop()

    @property
    def is_continuous(self) -> bool:
        """Whether the job keeps polling instead of stopping after the available input."""
        return self._trigger_s is not None

    def wait(self) -> None:
        """Block until all queries terminate, and raise as soon as one of them fails."""
        while not all([query.awaitTermination(1) for query in self.queries]):
            pass

    def at_end_of_input(self, callback: Callable[[], None]) -> None:
        """Register a callback for when a run without ``trigger_s`` has processed all input."""
        self._last_steps.append(callback)

    def stop(self) -> None:
        """Stop the queries that are still running. A later run resumes them."""
        for query in self.queries:
            if query.isActive:
                self._last_steps.clear()
                query.stop()

    def pin(self, job_name: str, **settings: Any) -> None:
        """Persist the job name and settings, and raise if they differ from those already stored."""
        requested = {
            "job": job_name,
            "layout": _LAYOUT_VERSION,
            "text_input": self._text_input,
        }
        for name, value in settings.items():
            requested[name] = asdict(value) if is_dataclass(value) else value
        stored = self.files.keep_json(self.state_path("settings.json"), requested)
        if stored != requested:
            raise ValueError(
                f"{self.output} was started with {stored}, not with {requested}"
            )

    def use_small_tasks(self) -> None:
        """Use small tasks for tables and streams opened after this call, via job-scoped sessions."""
        self.spark, self.streams = with_small_tasks(self.spark), with_small_tasks(
            self.streams
        )

    def state_path(self, name: str) -> str:
        """Return the path of ``name`` in the job's internal state directory."""
        return f"{self.output}/state/{name}"

    def stream(self, source: str, schema: str) -> DataFrame:
        """Stream the Parquet files that land at ``source``."""
        return stream_files(
            self.streams, source, schema, files_per_batch=self.files_per_batch
        )

    def lines(self, source: str, feed: str | None = None) -> DataFrame:
        """Stream ``seq``, ``feed`` and ``line``, optionally filtered to one feed."""
        return filter_by_feed(
            self.stream(self.lines_table(source, feed), LINES_SCHEMA), feed
        )

    def lines_table(self, source: str, feed: str | None = None) -> str:
        """Return the path of the ``LINES_SCHEMA`` Parquet table: ``source`` or its landing table."""
        return self.land(source, feed).path if self._text_input else source

    def land(self, source: str, feed: str | None = None) -> AppendTable:
        """Ingest each new text file once into a landing table, numbering lines in arrival order."""
        name = f"{feed}_lines" if feed else "lines"
        landing_table = self.append_table(
            name, "seq BIGINT, feed STRING, line STRING", label="feed"
        )
        self.files.make_folder(landing_table.path)

        def ingest_batch(text_df: DataFrame, batch_id: int) -> None:
            first_seq = self.recall(name, batch_id, default=0)
            line_count = landing_table.append(
                add_line_numbers(text_df, feed, first_seq), batch_id
            ).count()
            self.remember(name, batch_id, first_seq + line_count)

        self.each_batch(
            name,
            stream_text(self.streams, source, feed, self.files_per_batch),
            ingest_batch,
        )
        if not self.is_continuous:
            self.wait()
        return landing_table

    def events(self, source: str, feed: Feed) -> DataFrame:
        """Stream a feed's parsed events, quarantining invalid lines in ``<feed>_rejects``."""
        lines_df = self.lines(source, feed.name)
        self.write(f"{feed.name}_rejects", rejects(lines_df, feed))
        return parse_lines(lines_df, feed, on_error="drop")

    def remember(self, name: str, batch_id: int, value: Any) -> None:
        """Store a small JSON value for the next micro-batch and delete state not needed for replay."""
        self.files.keep_json(self.state_path(f"{name}/{batch_id}.json"), value)
        self.files.discard(self.state_path(f"{name}/{batch_id - 2}.json"))

    def remembers(self, name: str, batch_id: int) -> bool:
        """Return whether this micro-batch has already stored its value."""
        return self.files.exists(self.state_path(f"{name}/{batch_id}.json"))

    def recall(self, name: str, batch_id: int, default: Any) -> Any:
        """Return the value stored by the previous micro-batch, or ``default`` for batch 0."""
        if batch_id == 0:
            return default
        return self.files.read_json(self.state_path(f"{name}/{batch_id - 1}.json"))

    def carry_over(self, name: str, schema: StructType | str) -> BatchStateStore:
        """Open a state store for rows carried over from one micro-batch to the next."""
        return BatchStateStore(self.spark, self.state_path(name), schema)

    def append_table(
        self, name: str, schema: StructType | str, **layout: str
    ) -> AppendTable:
        """Open an append-only table for this job. See ``BatchTable`` for the ``layout`` options."""
        return AppendTable(
            self.spark, f"{self.output}/{name}", schema, _is_state(name), **layout
        )

    def upsert_table(
        self, name: str, schema: str, key: Sequence[str], **layout: str
    ) -> UpsertTable:
        """Open a table for this job that supports upserts on ``key``."""
        path = f"{self.output}/{name}"
        return UpsertTable.create(
            self.spark, path, schema, key, is_state=_is_state(name), **layout
        )

    def write(self, name: str, df: DataFrame, path: str | None = None) -> Table:
        """Append a stateless stream to a table using Spark's exactly-once file sink."""
        table = Table(self.spark, path or f"{self.output}/{name}", df.schema)
        self.start(name, df.writeStream.format("parquet").option("path", table.path))
        return table

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        batch_fn: Step,
        mode: str = "append",
        few_keys: bool = False,
    ) -> None:
        """Call ``batch_fn(batch_df, batch_id)`` for every micro-batch, replaying interrupted ones.

        Each state partition commits its own state store in every batch, so set ``few_keys`` for
        low-cardinality aggregations, such as one key per hour.
        """

        def run_timed_batch(batch_df: DataFrame, batch_id: int) -> None:
            start = time.monotonic()
            batch_fn(batch_df, batch_id)
            log.info(
                "%s: batch %d took %.1f s", name, batch_id, time.monotonic() - start
            )

        self.start(
            name,
            df.writeStream.outputMode(mode).foreachBatch(run_timed_batch),
            few_keys,
        )

    def start(
        self, name: str, writer: DataStreamWriter, few_keys: bool = False
    ) -> None:
        """Start a query with this job's trigger and a dedicated checkpoint location."""
        if self.is_continuous:
            writer = writer.trigger(processingTime=f"{self._trigger_s} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        writer = writer.option(
            "checkpointLocation", f"{self.output}/checkpoints/{name}"
        )
        if few_keys:
            settings = _SMALL_STATE_CONF
        else:
            settings = {
                key: self.spark.conf.get(key, value)
                for key, value in _LARGE_STATE_CONF.items()
            }
        with _override_conf(self.streams, settings):
            self.queries.append(writer.queryName(f"{self.output}/{name}").start())


def filter_by_feed(lines_df: DataFrame, feed: str | None) -> DataFrame:
    """Select ``seq``, ``feed`` and ``line``, optionally filtered to one feed."""
    lines_df = lines_df.select("seq", "feed", "line")
    return lines_df.filter(lines_df["feed"] == feed) if feed else lines_df


def _is_state(name: str) -> bool:
    return name.startswith("state/")


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings; a query copies them when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
