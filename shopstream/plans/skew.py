"""Detect keys that are too large for one task and distribute them across many tasks.

A key is *hot* if it fills an average shuffle partition, and a *slice* is an eighth of that size.
Hot keys are detected from a sample of a few rows per slice, so all hot-key metadata that is
collected or broadcast is bounded by the number of shuffle partitions, regardless of data size.
The sample only determines where rows are processed; it never affects results.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    width_bucket,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from shopstream.plans.lineage import materialize
from shopstream.plans.settings import (
    BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    get_setting,
    get_shuffle_partitions,
)

# Columns added by ``slice_hot_keys``.
HOT_KEY = "_hot_key"
SLICE = "_slice"

_SLICES_PER_PARTITION = 8
_MAX_SLICES = 2**17
_SAMPLES_PER_SLICE = 16
_BUCKETS_PER_BOUNDARY = 8


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split each hot key into consecutive ranges of ``order``, each about one slice in size.

    Adds ``HOT_KEY``, an ID that is null for keys that are not hot, and ``SLICE``, the ordered index
    of the range within its key. If there are no hot keys, the input is returned unchanged. If
    ``keys`` is empty, the whole table is treated as one hot key.

    If equal-width buckets of the first order column balance the rows well, slices are computed
    arithmetically. Otherwise the boundaries are quantiles over all order columns, which split a key
    evenly even if all its rows have the same timestamp.
    """
    sample_df, samples_per_slice = _sample(
        rows.select(*keys, *order), _SLICES_PER_PARTITION if keys else 1
    )
    if sample_df is None:
        return rows
    sorted_samples = sort_array(collect_list(struct(*order)))
    quantiles = F.filter(
        sorted_samples, lambda _, index: (index + 1) % samples_per_slice == 0
    )
    boundaries = sample_df.groupBy(*keys).agg(quantiles.alias("_cuts"))
    if keys:
        boundaries = boundaries.filter(size("_cuts") >= _SLICES_PER_PARTITION)
    is_numeric = isinstance(
        rows.schema[order[0]].dataType, (NumericType, TimestampType)
    )
    leading_values = transform(
        "_cuts", lambda boundary: boundary[order[0]] if is_numeric else lit(None)
    )
    boundaries = boundaries.withColumn("_leads", leading_values.cast("array<double>"))
    boundaries = boundaries.withColumn(HOT_KEY, monotonically_increasing_id())

    arrow_table = boundaries.toArrow()
    if arrow_table.num_rows == 0:
        return rows
    hot_keys = rows.sparkSession.createDataFrame(arrow_table, boundaries.schema)
    if all(map(_are_boundaries_spread_out, arrow_table["_leads"].to_pylist())):
        return _slice_equal_width(rows, hot_keys, keys, order[0])
    return _slice_at_boundaries(
        rows, hot_keys, keys, order, max(map(len, arrow_table["_leads"]))
    )


def _are_boundaries_spread_out(cuts: list[float | None]) -> bool:
    """Check that the boundaries are spread out so no equal-width bucket would fill half a partition."""
    if None in cuts or len(set(cuts)) < 2:
        return False
    bucket_counts, _ = np.histogram(
        np.subtract(cuts, cuts[0]), _BUCKETS_PER_BOUNDARY * len(cuts)
    )
    return bucket_counts.max() < _SLICES_PER_PARTITION / 2


def _slice_equal_width(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    bucket_params = {
        "_low": array_min("_leads"),
        "_high": array_max("_leads"),
        "_stretches": _BUCKETS_PER_BOUNDARY * size("_leads"),
    }
    joined_df = _join_hot_keys(
        rows,
        hot_keys.withColumns(bucket_params).select(*keys, HOT_KEY, *bucket_params),
        keys,
    )
    bucket = width_bucket(col(order_col).cast("double"), *bucket_params)
    return joined_df.withColumn(SLICE, zeroifnull(bucket).cast("int")).drop(
        *bucket_params
    )


def _slice_at_boundaries(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Assign slices by binary search for the number of boundaries before each row.

    Uses one projection per bit. Keep each step small: they all compile into a single method, and
    the JVM does not JIT-compile large methods.
    """
    rows = _join_hot_keys(rows, hot_keys.select(*keys, HOT_KEY, "_cuts"), keys)
    rows = rows.withColumns({SLICE: lit(0), "_position": struct(*order)})
    for bit in reversed(range(max_boundaries.bit_length())):
        is_after_boundary = f"get(_cuts, {SLICE} | {2**bit - 1}) < _position"
        rows = rows.withColumn(
            SLICE, expr(f"{SLICE} | if({is_after_boundary}, {2**bit}, 0)")
        )
    # The explode stops the optimizer from inlining the steps into an exponentially large expression.
    return rows.drop("_cuts", "_position").withColumn(SLICE, explode(array(SLICE)))


class SaltedJoin:
    """Salted shuffle joins between a skewed fact table and lookup tables with one row per key.

    Fact rows with a hot key are salted by the hash of all their columns, and the lookup row for
    that key is replicated once per salt. Other keys are not replicated.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        sample_df, samples_per_slice = _sample(
            facts.select(*keys), _SLICES_PER_PARTITION
        )
        self._facts = facts
        self._keys = list(keys)
        self._hot = None
        if sample_df is not None:
            salt_counts = sample_df.groupBy(*keys).agg(
                floor(count("*") / samples_per_slice).alias("_salts")
            )
            self._hot = _collect_hot_keys(
                salt_counts.filter(col("_salts") >= _SLICES_PER_PARTITION)
            )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to ``lookup``. Supports inner, left, semi and anti joins."""
        if self._hot is None:
            return self._facts.join(lookup, self._keys, how)
        salted_facts = _join_hot_keys(self._facts, self._hot, self._keys)
        salted_facts = salted_facts.select(
            *self._facts.columns, _assign_salt(self._facts, "_salts")
        )
        replicated_lookup = _join_hot_keys(lookup, self._hot, self._keys)
        replicated_lookup = replicated_lookup.select(
            *lookup.columns, _explode_salts("_salts")
        )
        return salted_facts.join(replicated_lookup, [*self._keys, "_salts"], how).drop(
            "_salts"
        )


def salted_inner_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames, either or both of which may have hot keys.

    Each side salts its own hot-key rows and replicates them across the other side's salts.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = [
        df.select(*keys, lit(name).alias("_side")) for name, df in sides.items()
    ]
    sample_df, samples_per_slice = _sample(
        tagged_keys[0].union(tagged_keys[1]), _SLICES_PER_PARTITION
    )
    if sample_df is None:
        return left.join(right, list(keys))
    salt_counts = [
        expr(f"count_if(_side = '{name}') div {samples_per_slice} + 1 AS {name}")
        for name in sides
    ]
    hot_keys = sample_df.groupBy(*keys).agg(*salt_counts)
    hot_keys = _collect_hot_keys(
        hot_keys.filter(col("_left") + col("_right") > _SLICES_PER_PARTITION)
    )
    if hot_keys is None:
        return left.join(right, list(keys))

    def add_salts(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        salt_cols = _assign_salt(df, side), _explode_salts(other_side)
        return _join_hot_keys(df, hot_keys, keys).select(*df.columns, *salt_cols)

    return (
        add_salts("_left", "_right")
        .join(add_salts("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )


class LookupTable:
    """A table with one row per key, whose size is measured once to choose a join strategy.

    Uses a broadcast join if it fits in ``spark.shopstream.broadcastBytes``, otherwise a salted join.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = materialize(rows)
        self._keys = list(keys)
        row_bytes = sum(
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in rows.schema
        )
        total_bytes = self.rows.agg(F.sum(row_bytes)).first()[0] or 0
        self.is_broadcast = total_bytes <= get_setting(
            rows.sparkSession, BROADCAST_BYTES
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``facts`` as the left side. Supports inner, left, semi and anti joins."""
        if self.is_broadcast:
            return facts.join(broadcast(self.rows), self._keys, how)
        return SaltedJoin(facts, self._keys).join(self.rows, how)


def _sample(rows: DataFrame, min_slices: int) -> tuple[DataFrame | None, int]:
    """Return a sample of bounded size and the number of sampled rows that represent one slice.

    The sample is None if the input has too few rows to fill ``min_slices``.
    """
    spark, row_count = rows.sparkSession, rows.count()
    num_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)
    rows_per_slice = max(
        math.ceil(row_count / num_slices), get_setting(spark, MIN_SLICE_ROWS)
    )
    samples_per_slice = min(rows_per_slice, _SAMPLES_PER_SLICE)
    if row_count < min_slices * rows_per_slice:
        return None, samples_per_slice
    return rows.sample(samples_per_slice / rows_per_slice, seed=0), samples_per_slice


def _collect_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Collect the bounded hot-key table so all consumers see the same rows. Return None if empty."""
    arrow_table = hot_keys.toArrow()
    return (
        hot_keys.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def _assign_salt(rows: DataFrame, salt_col: str) -> Column:
    return pmod(xxhash64(*rows.columns), coalesce(salt_col, lit(1))).alias(salt_col)


def _explode_salts(salt_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(salt_col, lit(1)) - 1)).alias(salt_col)


def _join_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join the bounded hot-key table. The join is null-safe because null can be a hot key."""
    value_cols = [name for name in hot_keys.columns if name not in keys]
    if not keys:
        return rows.withColumns(
            {name: hot_keys.select(name).scalar() for name in value_cols}
        )
    hot_keys = hot_keys.select(
        *[col(key).alias(f"_same_{key}") for key in keys], *value_cols
    )
    join_condition = [col(key).eqNullSafe(col(f"_same_{key}")) for key in keys]
    return rows.join(broadcast(hot_keys), join_condition, "left").select(
        *rows.columns, *value_cols
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of one value in a broadcast hash table, erring on the high side."""
    payload_bytes = lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif not isinstance(data_type, AtomicType):
        raise TypeError(f"cannot measure a value of type {data_type.simpleString()}")
    return zeroifnull(payload_bytes).cast("long") + 16
