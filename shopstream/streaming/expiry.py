"""Windowed counts whose state is evicted as soon as the window expires."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from shopstream.functions.time import floor_to, micros
from shopstream.operators.windows import (
    SlidingWindows,
    explode_windows,
    merge_panes,
    sum_per_window,
)
from shopstream.plans.lineage import stage, unstage
from shopstream.streaming.panes import columns_ddl, panes_ddl
from shopstream.streaming.runner import Runner


class ExpiringCounts:
    """Counts flushed from state to table ``name`` once event time is ``grace_s`` past their window.

    State is a single batch holding the panes of active windows. The table stores additive partial
    counts: one row per key when its window expires, plus one for each step with late events for it.
    Late events therefore never read the table or restore an expired window to state.
    """

    def __init__(
        self,
        run: Runner,
        name: str,
        keys: Mapping[str, str],
        periods: SlidingWindows,
        grace_s: float,
    ):
        schema = columns_ddl({"period_end": "BIGINT", **keys, "cnt": "BIGINT"})
        self._results = run.append_table(name, schema, time="period_end")
        self._state = run.carry_over(name, panes_ddl(keys, ["cnt"]))
        self._keys = list(keys)
        self._periods = periods
        self._grace_s = grace_s

    def add(self, panes_df: DataFrame, step_id: int, clock: int | None) -> None:
        """Merge a step's panes into state and evict windows expired at ``clock`` (microseconds)."""
        # State is written last, so if it exists the step is complete and needs no earlier state.
        if self._state.complete(step_id):
            return
        combined_df = self._state.read_batch(step_id - 1).unionByName(panes_df)
        merged_df = stage(merge_panes(combined_df, self._keys))
        expired_df, active_df = self._split(merged_df, clock)
        self._results.append(self._totals(expired_df), step_id)
        self._state.append(active_df, step_id)
        self._state.discard(step_id - 1)
        unstage(merged_df)

    def freed(self) -> DataFrame:
        """Return ``cnt`` per key for each expired window, including late events."""
        grouped = self._results.read().groupBy("period_end", *self._keys)
        return grouped.agg(F.sum("cnt").alias("cnt"))

    def live(self) -> DataFrame:
        """Return the running ``cnt`` per key for each active window."""
        return self._totals(
            self._state.read_batch(max(self._state.batch_ids(), default=0))
        )

    def _split(
        self, panes_df: DataFrame, clock: int | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split each pane into its expired and active windows."""
        if clock is None:
            return panes_df.limit(0), panes_df
        watermark_s = (clock - micros(self._grace_s)) // micros(1)
        first_end = col("first_end")
        last_end = col("last_end")
        slide_s = self._periods.slide_s
        last_expired_end = first_end + floor_to(watermark_s - first_end, slide_s)
        return (
            panes_df.filter(first_end <= watermark_s).withColumn(
                "last_end", least(last_end, last_expired_end)
            ),
            panes_df.filter(last_end > watermark_s).withColumn(
                "first_end", greatest(first_end, last_expired_end + slide_s)
            ),
        )

    def _totals(self, merged_df: DataFrame) -> DataFrame:
        if self._periods.overlap > 1:
            totals_df = sum_per_window(merged_df, self._keys, self._periods)
        else:
            totals_df = explode_windows(merged_df, self._periods)
        return totals_df.withColumnRenamed("window_end", "period_end")
