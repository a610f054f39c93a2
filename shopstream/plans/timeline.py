"""Window functions that stay parallel when the partition key is heavily skewed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    lit,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from shopstream.plans.lineage import materialize
from shopstream.plans.skew import HOT_KEY, SLICE, slice_hot_keys

Frame = Callable[[WindowSpec, Sequence[str]], WindowSpec]


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results over subsets of a key's rows can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build a max aggregate that ignores nulls. A struct with the order columns first gives the latest row."""
    return MergeableAggregate(value, F.max, greatest)


def least(value: Column) -> MergeableAggregate:
    """Build a min aggregate that ignores nulls. A struct with the order columns first gives the earliest row."""
    return MergeableAggregate(value, F.min, F.least)


def total(value: Column) -> MergeableAggregate:
    """Build an aggregate that sums integers or counts true values, giving 0 for empty input."""
    return MergeableAggregate(
        value.cast("long"), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, with window functions over preceding and following rows.

    ``Window.partitionBy(key)`` sends all rows of a key to one task. A timeline splits hot keys into
    slices and evaluates the window within each. Values carried across slice boundaries are computed
    from one small summary per slice, a table bounded by the number of shuffle partitions, and
    broadcast back. All added columns share one shuffle of the rows; only a column that depends on
    another reshuffles the hot keys for its summaries. Without hot keys the plan is a plain window.

    The input is read several times; ``materialize`` it first unless it is a simple scan.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    carries: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ts", "seq")
    ) -> Self:
        """Build a timeline from ``df``. The ``order`` columns must uniquely identify a key's rows."""
        return cls(slice_hot_keys(df, keys, order), tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The input with the columns added so far."""
        return self.sliced.drop(HOT_KEY, SLICE)

    def preceding(self, **aggregates: MergeableAggregate) -> Self:
        """Add aggregates over the key's rows strictly before each row."""
        return self._fold(aggregates, _preceding_frame)

    def following(self, **aggregates: MergeableAggregate) -> Self:
        """Add aggregates over the key's rows strictly after each row."""
        return self._fold(aggregates, _following_frame)

    def overall(self, **aggregates: MergeableAggregate) -> Self:
        """Add aggregates over all of the key's rows."""
        return self._fold(aggregates, _unbounded_frame)

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each key."""
        with_counts = self.preceding(**{name: total(lit(1))})
        return replace(
            with_counts, sliced=with_counts.sliced.withColumn(name, col(name) + 1)
        )

    def lag(self, row: Column, *names: str) -> Self:
        """Add one column per name, holding the struct ``row`` from 1, 2, ... rows earlier."""
        return self._shift(row, names, asc, desc)

    def lead(self, row: Column, *names: str) -> Self:
        """Add one column per name, holding the struct ``row`` from 1, 2, ... rows later."""
        return self._shift(row, names, desc, asc)

    @property
    def _is_cut(self) -> bool:
        return SLICE in self.sliced.columns

    @property
    def _each_slice(self) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([HOT_KEY, SLICE] if self._is_cut else [])
        )

    @property
    def _hot_rows(self) -> DataFrame:
        return self.sliced.filter(col(HOT_KEY).isNotNull())

    def _fold(self, aggregates: Mapping[str, MergeableAggregate], frame: Frame) -> Self:
        slice_window = frame(self._each_slice, self.order)
        columns = {}
        for name, agg in aggregates.items():
            slice_value = agg.aggregate(agg.value).over(slice_window)
            carry_value = col("_carry")[name] if self._is_cut else lit(None)
            if frame is _unbounded_frame:
                # The carry covers all slices, including this row's, so avoid double counting.
                slice_value = when(carry_value.isNull(), slice_value)
            columns[name] = agg.combine(slice_value, carry_value)
        if not self._is_cut:
            return replace(self, sliced=self.sliced.withColumns(columns))
        summaries = self._hot_rows.groupBy(HOT_KEY, SLICE).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        key_window = frame(Window.partitionBy(HOT_KEY), [SLICE])
        carry_cols = [
            agg.aggregate(col(name)).over(key_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return self._with_carry(
            summaries.withColumn("_carry", struct(*carry_cols)), columns
        )

    def _shift(
        self,
        row: Column,
        names: Sequence[str],
        sort_forward: Callable[[str], Column],
        sort_reverse: Callable[[str], Column],
    ) -> Self:
        slice_window = self._each_slice.orderBy(*map(sort_forward, self.order))
        columns = {
            name: F.lag(row, offset).over(slice_window)
            for offset, name in enumerate(names, 1)
        }
        if not (names and self._is_cut):
            return replace(self, sliced=self.sliced.withColumns(columns))

        # The first rows of a slice take their lagged values from the last rows of preceding slices.
        reverse_row_number = row_number().over(
            self._each_slice.orderBy(*map(sort_reverse, self.order))
        )
        key_window = Window.partitionBy(HOT_KEY).orderBy(*map(sort_forward, self.order))
        carry_df = (
            self._hot_rows.withColumn("_from_end", reverse_row_number)
            .filter(col("_from_end") <= len(names))
            .withColumn(
                "_carry",
                collect_list(row).over(key_window.rowsBetween(-len(names), -1)),
            )
            .withColumn("_after_cut", F.lag(SLICE).over(key_window) != col(SLICE))
            .filter("_after_cut")
        )
        position = size("_carry") + row_number().over(slice_window) - 1
        for offset, name in enumerate(names, 1):
            columns[name] = coalesce(columns[name], get("_carry", position - offset))
        return self._with_carry(carry_df, columns)

    def _with_carry(self, carry_df: DataFrame, columns: dict[str, Column]) -> Self:
        carry_df = carry_df.select(HOT_KEY, SLICE, "_carry")
        if self.carries:
            # Summaries depend on all previous steps, so leaving them lazy would double the plan size.
            carry_df = materialize(carry_df)
        joined_df = self.sliced.join(broadcast(carry_df), [HOT_KEY, SLICE], "left")
        return replace(
            self,
            sliced=joined_df.withColumns(columns).drop("_carry"),
            carries=self.carries + 1,
        )


def _unbounded_frame(window: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return window


def _preceding_frame(window: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_frame(window: WindowSpec, order: Sequence[str]) -> WindowSpec:
    # Spark recomputes a shrinking frame for every row, so use a growing frame in reverse order.
    return window.orderBy(*map(desc, order)).rowsBetween(Window.unboundedPreceding, -1)
