"""Group rows into spans, the batch equivalent of a per-key timer that is set only when none is active.

Each row has a boolean ``kind`` and integer ``clock`` and ``deadline`` columns. The rows of a key
are processed in ``clock``, ``seq`` order. If no span is open, a row starts one, which expires when
the clock passes that row's deadline. Rows of the same kind are added to the span without extending
it. A row of the opposite kind is added to the span and closes it.

Whether a row starts a span depends on all earlier spans, so a window function cannot express this.
Sorted partitions are scanned with NumPy instead. Hot keys are split into slices: each slice first
computes a digest of the span it would leave open for every possible initial state. The digests are
then chained to find each slice's actual initial state, from which the slice is scanned.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from shopstream.plans.sizing import repartition_for_growth
from shopstream.plans.skew import HOT_KEY, SLICE, slice_hot_keys

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel for the earliest clock value, or for a deadline that expires immediately.
MIN_TIME = -(2**62)

_ROW_COLUMNS = ["kind", "clock", "seq", "deadline"]
_ROW_SCHEMA = "kind BOOLEAN, clock BIGINT, seq BIGINT, deadline BIGINT"
_SLICE_KEY_SCHEMA = f"key BIGINT, {SLICE} INT"
_LAST_ROW_SCHEMA = (
    "last_kind BOOLEAN, last_clock BIGINT, last_seq BIGINT, last_deadline BIGINT"
)
_PARTIAL_SPAN_SCHEMA = f"key BIGINT, {_ROW_SCHEMA}, {_LAST_ROW_SCHEMA}, size BIGINT, closed BOOLEAN, nth BIGINT"


def compute_spans(df: DataFrame, key: str, longest_wait: int) -> DataFrame:
    """Return one row per span, keyed by the bigint column ``key``. Input values must not be null.

    A deadline must not exceed the clock of the key's next row by more than ``longest_wait``.

    The output has the key, the first row's ``kind``, ``clock``, ``seq`` and ``deadline``, the last
    row's ``last_clock``, ``last_seq`` and ``last_deadline``, the row count ``size``, and ``closed``.
    """
    df = slice_hot_keys(
        df.select(col(key).alias("key"), *_ROW_COLUMNS), ["key"], ["clock", "seq"]
    )
    if SLICE in df.columns:

        def compute_digest(slice_pdf: pd.DataFrame) -> pd.DataFrame:
            return _digest(slice_pdf, longest_wait)

        hot_df = df.where(col(HOT_KEY).isNotNull()).drop(HOT_KEY)
        inherited_spans = (
            repartition_for_growth(hot_df, "key", SLICE)
            .groupBy("key", SLICE)
            .applyInPandas(
                compute_digest,
                f"{_SLICE_KEY_SCHEMA}, {_ROW_SCHEMA}, {_LAST_ROW_SCHEMA}, closed BOOLEAN",
            )
            .groupBy("key")
            .applyInPandas(_propagate_open_spans, f"{_SLICE_KEY_SCHEMA}, {_ROW_SCHEMA}")
        )
        df = df.drop(HOT_KEY).withColumn("inherited", lit(False))
        df = df.unionByName(inherited_spans.withColumn("inherited", lit(True)))
    else:
        df = df.withColumns({SLICE: lit(0), "inherited": lit(False)})

    partial_spans = (
        df.repartition("key", SLICE)
        .sortWithinPartitions("key", SLICE, "clock", "seq")
        .mapInPandas(_scan_partition, _PARTIAL_SPAN_SCHEMA)
    )
    return partial_spans.groupBy(col("key").alias(key), *_ROW_COLUMNS).agg(
        *[
            max_by(f"last_{name}", "nth").alias(f"last_{name}")
            for name in _ROW_COLUMNS[1:]
        ],
        F.sum("size").alias("size"),
        F.max("closed").alias("closed"),
    )


def _find_span_ends(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end index and closed flag of the span each sorted row would start."""
    row_idx = np.arange(len(pdf))
    group_keys = pdf[["key", SLICE]].to_numpy()
    group_ids = np.append(0, (group_keys[1:] != group_keys[:-1]).any(axis=1).cumsum())
    unique_clocks, clock_rank = np.unique(pdf["clock"].to_numpy(), return_inverse=True)
    expiry_rank = np.searchsorted(
        unique_clocks, pdf["deadline"].to_numpy(), side="right"
    )
    offset = group_ids * (len(unique_clocks) + 1)
    expiry_idx = np.maximum(
        np.searchsorted(offset + clock_rank, offset + expiry_rank), row_idx + 1
    )

    kind_changes = np.flatnonzero(np.diff(pdf["kind"].to_numpy())) + 1
    next_change = np.append(kind_changes, len(pdf))[
        np.searchsorted(kind_changes, row_idx, side="right")
    ]
    closed = next_change < expiry_idx
    return np.where(closed, next_change + 1, expiry_idx), closed


def _get_last_row_columns(
    pdf: pd.DataFrame, indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {f"last_{name}": pdf[name].to_numpy()[indices] for name in _ROW_COLUMNS}


def _scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the spans of a sorted partition, as numbered partial spans where they cross batches."""
    open_span = None
    for batch_idx, batch in enumerate(batches):
        pdf = pd.concat([open_span, batch], ignore_index=True)
        ends, closed = _find_span_ends(pdf)

        # Find the span starts by following end indices from the first row, using pointer doubling.
        starts = np.array([0])
        jumps = np.append(ends, len(pdf))
        while jumps[0] < len(pdf):
            starts = np.append(starts, jumps[starts])
            jumps = jumps[jumps]
        starts = starts[starts < len(pdf)]

        start_rows = pdf.iloc[starts]
        partial_spans = start_rows[["key", *_ROW_COLUMNS]].assign(
            **_get_last_row_columns(pdf, ends[starts] - 1),
            size=ends[starts] - starts - start_rows["inherited"].to_numpy(),
            closed=closed[starts],
            nth=start_rows[SLICE].to_numpy(np.int64) * 2**32 + batch_idx,
        )
        yield partial_spans[partial_spans["size"] > 0]
        open_span = (
            None if closed[starts[-1]] else start_rows.tail(1).assign(inherited=True)
        )


def _digest(pdf: pd.DataFrame, longest_wait: int) -> pd.DataFrame:
    """Map each row that could start a slice's first new span to the resulting last span's start row.

    An inherited span ends at the first change of kind or at a change of clock within
    ``longest_wait``, so the digest does not grow with the number of rows.
    """
    pdf = pdf.sort_values(["clock", "seq"], ignore_index=True)
    ends, closed = _find_span_ends(pdf)
    last_start = np.where(ends < len(pdf), ends, np.arange(len(pdf)))
    while not np.array_equal(last_start, last_start[last_start]):
        last_start = last_start[last_start]

    first_kind_change = np.append(
        np.flatnonzero(np.diff(pdf["kind"].to_numpy())) + 1, len(pdf)
    )[0]
    clock = pdf["clock"].to_numpy()
    search_limit = np.searchsorted(clock, clock[0] + longest_wait, side="right") + 1
    clock_changes = (
        np.flatnonzero(np.diff(clock[: min(first_kind_change, search_limit)])) + 1
    )
    starts = np.union1d(clock_changes, [0, 1, first_kind_change, first_kind_change + 1])
    starts = starts[starts < len(pdf)]
    return pdf.iloc[starts].assign(
        **_get_last_row_columns(pdf, last_start[starts]),
        closed=closed[last_start[starts]],
    )


def _propagate_open_spans(digests: pd.DataFrame) -> pd.DataFrame:
    """Chain the digests of one key and return the start row of the open span each slice inherits."""
    inherited_spans, open_span = [], None
    for (key, slice_idx), digest in digests.sort_values(["clock", "seq"]).groupby(
        ["key", SLICE]
    ):
        start_idx = 0
        if open_span is not None:
            inherited_spans.append({"key": key, SLICE: slice_idx, **open_span})
            ends, closed = _find_span_ends(
                pd.concat([pd.DataFrame(inherited_spans[-1:]), digest])
            )
            start_idx, open_span = ends[0] - 1, None if closed[0] else open_span
        if start_idx < len(digest):
            last_span = {
                name: digest[f"last_{name}"].iloc[start_idx] for name in _ROW_COLUMNS
            }
            open_span = None if digest["closed"].iloc[start_idx] else last_span
    return pd.DataFrame(inherited_spans, columns=["key", SLICE, *_ROW_COLUMNS])
