"""Look up state written by earlier batches from within a micro-batch.

These jobs accept arbitrarily late rows, so their state cannot be evicted by a watermark. It is
stored in Parquet tables sorted by time or by key, and each batch reads only the ranges that it
affects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64, zeroifnull

from shopstream.functions.ranges import coalesce_ranges, in_ranges, collect_value_ranges
from shopstream.functions.time import MINUTE
from shopstream.operators.joins import prefilter_by_time
from shopstream.plans.lineage import materialize
from shopstream.plans.settings import BROADCAST_BYTES, get_setting
from shopstream.plans.skew import LookupTable
from shopstream.sinks.tables import AppendTable, Period, UpsertTable

_BYTES_PER_HASH = 32
_KEYS_PER_CELL = 256


def get_affected_periods(
    df: DataFrame, seconds: Column, reach_s: int = 0
) -> list[Period]:
    """Return coalesced time ranges covering every minute with data, padded by ``reach_s``."""
    minute_ranges = collect_value_ranges(df, seconds, MINUTE)
    return coalesce_ranges(
        (start - reach_s, end + reach_s) for start, end in minute_ranges
    )


def read_nearby_history(
    table: AppendTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    reach_s: int,
    batch_id: int,
) -> DataFrame:
    """Read a superset of earlier batches' rows within ``reach_s`` of a new row with the same key."""
    if not table.has(batch_id - 1):
        return table.empty()
    stored_df = table.read(
        batch_id, get_affected_periods(batch_df, table.seconds, reach_s)
    )
    return prefilter_by_time(stored_df, batch_df, keys, table.seconds, reach_s)


def drop_already_stored(
    table: AppendTable, batch_df: DataFrame, dedup_keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Deduplicate against earlier batches on ``dedup_keys``. Duplicates must share a timestamp."""
    if not table.has(batch_id - 1):
        return batch_df
    batch_df = materialize(batch_df)
    stored_df = table.read(batch_id, get_affected_periods(batch_df, table.seconds))
    seen_df = prefilter_by_keys(stored_df, batch_df, dedup_keys).select(
        struct(*dedup_keys).alias("_seen")
    )
    return batch_df.join(seen_df, struct(*dedup_keys) == col("_seen"), "left_anti")


def read_current_rows(
    table: UpsertTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    periods: Sequence[Period] | None,
) -> DataFrame:
    """Read the rows that match ``batch_df`` on ``keys``, as of the previous batch."""
    key_lookup = LookupTable(batch_df.select(*keys).distinct(), keys)
    return table.current(
        key_lookup.join(
            _read_pruned_history(table, batch_df, batch_id, periods), "left_semi"
        )
    )


def join_stored_rows(
    table: UpsertTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Left join each key's current row as the struct column ``stored``, null for new keys.

    ``batch_df`` must have one row per key.
    """
    if table.changes.has(batch_id - 1):
        batch_df = materialize(batch_df)
        periods = (
            get_affected_periods(batch_df, table.changes.seconds)
            if table.changes.time
            else None
        )
        history_df = _read_pruned_history(table, batch_df, batch_id, periods)
        stored_df = table.current(prefilter_by_keys(history_df, batch_df, table.key))
    else:
        stored_df = table.read(batch_id)
    return batch_df.join(
        stored_df.select(*table.key, struct("*").alias("stored")), table.key, "left"
    )


def add_stored_value(col_name: str) -> Column:
    """Add a column of ``join_stored_rows`` output to its stored value, which defaults to zero."""
    return (col(col_name) + zeroifnull(f"stored.{col_name}")).alias(col_name)


def prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most unmatched stored rows before a shuffle, if the batch's key hashes fit in a broadcast."""
    if batch_df.count() * _BYTES_PER_HASH > get_setting(
        batch_df.sparkSession, BROADCAST_BYTES
    ):
        return stored_df
    key_hashes_df = broadcast(batch_df.select(xxhash64(*keys).alias("_wanted")))
    return stored_df.join(key_hashes_df, xxhash64(*keys) == col("_wanted"), "left_semi")


def _read_pruned_history(
    table: UpsertTable,
    batch_df: DataFrame,
    batch_id: int,
    periods: Sequence[Period] | None,
) -> DataFrame:
    """Read earlier changes in ``periods``, pruned to the batch's key ranges if there is a sort key."""
    history_df = table.changes.history(batch_id, periods)
    sort_key = table.changes.sorted_by
    if sort_key is None:
        return history_df
    return history_df.filter(
        in_ranges(
            sort_key, collect_value_ranges(batch_df, col(sort_key), _KEYS_PER_CELL)
        )
    )
