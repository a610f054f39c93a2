"""Sliding-window counts and rankings that any later micro-batch may update."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, some, struct, when

from shopstream.functions.time import micros
from shopstream.operators.ranking import top_n
from shopstream.operators.shortlist import top_n_with_pruning
from shopstream.operators.windows import SlidingWindows, merge_panes, sum_per_window
from shopstream.plans.lineage import materialize
from shopstream.streaming.history import (
    prefilter_by_keys,
    read_nearby_history,
    get_affected_periods,
)
from shopstream.streaming.runner import Runner


class PaneLog:
    """Append-only log of every micro-batch's panes, used to recompute affected window totals.

    State grows with panes rather than with windows, so it does not depend on how many windows
    overlap. ``keys`` maps each key column to its data type.
    """

    def __init__(
        self,
        run: Runner,
        keys: Mapping[str, str],
        windows: SlidingWindows,
        measures: Sequence[str] = ("cnt",),
    ):
        self._table = run.append_table(
            "state/panes", panes_ddl(keys, measures), time="last_end"
        )
        self._keys, self._windows = list(keys), windows

    def store(self, panes_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch's merged panes and return them. Measures may be negative."""
        return self._table.append(panes_df, batch_id)

    def earlier(self, panes_df: DataFrame, batch_id: int) -> DataFrame:
        """Read a superset of earlier batches' panes that share a key and window with ``panes_df``."""
        nearby_df = read_nearby_history(
            self._table, panes_df, self._keys, self._windows.size_s, batch_id
        )
        return merge_panes(nearby_df, self._keys)

    def totals(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Compute totals, including zeros, for the windows and keys in the output of ``store``."""
        return _compute_affected_totals(
            self.earlier(new_df, batch_id), new_df, self._keys, self._windows
        )


class OpenWindowPanes:
    """Like ``PaneLog``, for windows that are finalized once the clock is ``grace_s`` past their end.

    Only the panes of open windows carry over to the next step, so state does not grow with time.
    """

    def __init__(
        self,
        run: Runner,
        keys: Mapping[str, str],
        windows: SlidingWindows,
        grace_s: float,
        measures: Sequence[str] = ("cnt",),
    ):
        self._open = run.carry_over("panes", panes_ddl(keys, measures))
        self._keys = list(keys)
        self._windows = windows
        self._grace_s = grace_s

    def store(self, panes_df: DataFrame, step_id: int, clock: int | None) -> DataFrame:
        """Store a step's panes, evict those expired as of ``clock``, and return the new panes."""
        new_df = materialize(panes_df.select(self._open.schema.names))
        state_df = self._open.read_batch(step_id - 1).union(new_df)
        if clock is not None:
            state_df = state_df.filter(
                col("last_end") > (clock - micros(self._grace_s)) // micros(1)
            )
        self._open.append(merge_panes(state_df, self._keys), step_id)
        return new_df

    def totals(self, new_df: DataFrame, step_id: int) -> DataFrame:
        """Compute totals for the windows and keys in the output of ``store``."""
        old_df = prefilter_by_keys(
            self._open.read_batch(step_id - 1), new_df, self._keys
        )
        return _compute_affected_totals(old_df, new_df, self._keys, self._windows)


class IncrementalTopN:
    """Maintains the top ``n`` entries per window, for monotonically increasing counts.

    An entry cannot move up unless its count changes, so a window's new ranking is computed from the
    stored ranking and the entries that the batch updated. The last column in ``keys`` is ranked
    within each group defined by the others.
    """

    def __init__(
        self,
        run: Runner,
        name: str,
        keys: Mapping[str, str],
        windows: SlidingWindows,
        n: int,
    ):
        *self._groups, self._entry = keys
        schema = columns_ddl(
            {"window_end": "BIGINT", "rank": "BIGINT", **keys, "cnt": "BIGINT"}
        )
        primary_key = ["window_end", *self._groups, "rank"]
        self.table = run.upsert_table(name, schema, primary_key, time="window_end")
        self._windows, self._n = windows, n

    def add(
        self, pane_store: PaneLog | OpenWindowPanes, new_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Apply newly stored panes and return the full ranking of each window that changed."""
        if batch_id == 0:
            ranking_df = top_n_with_pruning(
                new_df, self._entry, self._windows, self._n, self._groups
            )
            return self.table.upsert(ranking_df, batch_id)

        partition_cols = ["window_end", *self._groups]
        candidates_df = materialize(
            top_n(
                pane_store.totals(new_df, batch_id),
                partition_cols,
                self._entry,
                self._n,
            )
        )
        previous_df = self.table.read(
            batch_id, get_affected_periods(candidates_df, col("window_end"))
        )
        entries_df = materialize(self._side_by_side(previous_df, candidates_df))

        unpivot_expr = (
            "stack(2, false, old.rank, old.cnt, true, rank, cnt) AS (is_add, rank, cnt)"
        )
        changes_df = entries_df.filter("is_changed").selectExpr(
            *partition_cols, self._entry, unpivot_expr
        )
        self.table.apply(changes_df.filter("rank IS NOT NULL"), batch_id)
        revised_df = entries_df.filter("is_revised AND rank IS NOT NULL")
        return revised_df.select(*partition_cols, "rank", self._entry, "cnt")

    def _side_by_side(
        self, previous_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Return each entry's ``old`` and new rank and count.

        Requires a single shuffle of at most 2n rows per ranking.
        """
        partition_cols = ["window_end", *self._groups]
        stored_df = previous_df.withColumn("old", struct("rank", "cnt"))
        combined_df = stored_df.unionByName(candidates_df, allowMissingColumns=True)
        grouped = combined_df.repartition("window_end").groupBy(
            *partition_cols, self._entry
        )
        row_num = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("cnt"), self._entry)
        )
        return (
            grouped.agg(F.max("old").alias("old"), F.max("cnt").alias("cnt"))
            .withColumn("rank", when(row_num <= self._n, row_num.cast("long")))
            .withColumn("is_changed", expr("NOT (old.rank <=> rank) OR old.cnt != cnt"))
            .withColumn(
                "is_revised", some("is_changed").over(Window.partitionBy("window_end"))
            )
        )


def _compute_affected_totals(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    panes_df = old_df.withColumn("_new", lit(0)).unionByName(
        new_df.withColumn("_new", lit(1))
    )
    return sum_per_window(panes_df, keys, windows).filter("_new > 0").drop("_new")


def panes_ddl(keys: Mapping[str, str], measures: Sequence[str]) -> str:
    """Build the DDL schema string for panes with the given keys and measures."""
    return columns_ddl(
        {**keys, **dict.fromkeys(["first_end", "last_end", *measures], "BIGINT")}
    )


def columns_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
