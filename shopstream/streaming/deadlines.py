"""Buffer missing-event results, such as timeouts, until their event-time deadline passes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    greatest,
    lit,
    some,
    timestamp_micros,
    unix_micros,
    when,
)

from shopstream.plans.lineage import materialize
from shopstream.sinks.tables import UpsertTable
from shopstream.streaming.history import read_current_rows
from shopstream.streaming.runner import Runner


class DeadlineBuffer:
    """Forwards changes to a table, buffering each insert until event time passes its ``due`` time.

    Without this, a continuous job would report every new order as timed out, then retract that
    result on payment. A bounded run buffers nothing and flushes rows buffered by an earlier run,
    even if there is no new input. A row is never buffered if ``due`` is null or if it replaces a
    published row.

    Micro-batch n is written as table batch 2n + 1, and a flush after it as batch 2n + 2.
    """

    def __init__(self, run: Runner, name: str, table: UpsertTable, due: Column):
        self._held = run.carry_over(f"{name}_not_due", table.changes.schema)
        self._run = run
        self._clock = f"{name}_clock"
        self._table = table
        self._due = due
        run.at_end_of_input(self._release)

    def apply(self, changes_df: DataFrame, events_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's changes. Event time is the maximum ``ts`` of all events so far."""
        max_event_time = self._advance_clock(events_df, batch_id)
        # A replayed batch repeats its original buffering decision, even if the run mode changed.
        is_published = self._table.changes.has(2 * batch_id + 1)
        should_buffer = self._held.has(batch_id) or (
            self._run.is_continuous and not is_published
        )
        if should_buffer or self._is_holding(batch_id - 1):
            changes_df = self._with_held(changes_df, self._held_after(batch_id - 1))
        if should_buffer:
            is_due = self._due.isNull() | (self._due < max_event_time).eqNullSafe(True)
            is_pending = col("is_add") & ~is_due & ~col("_replaces")
            changes_df = materialize(changes_df)
            self._held.append(changes_df.filter(is_pending), batch_id)
            changes_df = changes_df.filter(~is_pending)
        self._table.apply(changes_df, 2 * batch_id + 1)

    def standing(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the published or buffered rows for ``keys_df`` at the start of this micro-batch."""
        key = self._table.key
        buffered_df = (
            self._held_after(batch_id - 1)
            .drop("is_add")
            .join(keys_df, key, "left_semi")
        )
        return read_current_rows(
            self._table, keys_df, key, 2 * batch_id + 1, None
        ).unionByName(buffered_df)

    def _advance_clock(self, events_df: DataFrame, batch_id: int) -> Column:
        previous_clock = self._run.recall(self._clock, batch_id, default=None)
        new_clock = events_df.agg(
            greatest(F.max(unix_micros("ts")), lit(previous_clock))
        ).first()[0]
        self._run.remember(self._clock, batch_id, new_clock)
        return timestamp_micros(lit(new_clock).cast("long"))

    def _is_holding(self, batch_id: int) -> bool:
        return self._held.has(batch_id) and not self._table.changes.complete(
            2 * batch_id + 2
        )

    def _held_after(self, batch_id: int) -> DataFrame:
        return (
            self._held.read_batch(batch_id)
            if self._is_holding(batch_id)
            else self._held.empty()
        )

    def _release(self) -> None:
        last_batch_id = max(self._held.batch_ids(), default=-1)
        if self._is_holding(last_batch_id) and not self._table.changes.has(
            2 * last_batch_id + 3
        ):
            self._table.apply(
                self._held.read_batch(last_batch_id), 2 * last_batch_id + 2
            )

    def _with_held(self, changes_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
        """Merge changes over buffered rows by key, dropping retractions of unpublished rows."""
        is_buffered = col("_held")
        key_window = Window.partitionBy(*self._table.key)
        is_unchanged = every(is_buffered).over(key_window)
        was_buffered = some(is_buffered).over(key_window)
        flag_columns = {
            "_kept": when(is_buffered, is_unchanged).otherwise(
                col("is_add") | ~was_buffered
            ),
            "_replaces": ~every("is_add").over(key_window) & ~was_buffered,
        }
        return (
            buffered_df.withColumn("_held", lit(True))
            .unionByName(changes_df.withColumn("_held", lit(False)))
            .withColumns(flag_columns)
            .filter("_kept")
            .select(*buffered_df.columns, "_replaces")
        )
