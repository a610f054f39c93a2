"""Summarize sets of integers as a few ranges, for data skipping when scanning sorted files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor

# Inclusive lower and upper bounds.
Range = tuple[int, int]

_MAX_RANGES = 48
_MAX_CELLS = 20_000


def collect_value_ranges(
    df: DataFrame, value: Column, bucket_width: int
) -> list[Range]:
    """Collect the min and max of each non-empty bucket, widening buckets if there are too many."""
    while True:
        buckets = df.filter(value.isNotNull()).groupBy(floor(value / bucket_width))
        bounds = buckets.agg(F.min(value), F.max(value)).limit(_MAX_CELLS + 1).collect()
        if len(bounds) <= _MAX_CELLS:
            return [(lower, upper) for _, lower, upper in bounds]
        bucket_width *= 64


def coalesce_ranges(ranges: Iterable[Range], most: int = _MAX_RANGES) -> list[Range]:
    """Merge the input into no more than ``most`` covering ranges, preserving the widest gaps."""
    disjoint: list[Range] = []
    for lower, upper in sorted(ranges):
        if disjoint and lower <= disjoint[-1][1] + 1:
            lower = disjoint[-1][0]
            upper = max(upper, disjoint.pop()[1])
        disjoint.append((lower, upper))
    indices_by_gap = sorted(
        range(1, len(disjoint)), key=lambda i: disjoint[i - 1][1] - disjoint[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: most - 1]), len(disjoint)] if disjoint else []
    return [
        (disjoint[start][0], disjoint[end - 1][1])
        for start, end in zip(splits, splits[1:])
    ]


def in_ranges(
    column: str,
    ranges: Iterable[Range],
    is_time: bool = False,
    until: str | None = None,
) -> Column:
    """Match rows where ``column``, or the interval from ``column`` to ``until``, overlaps a range.

    Ranges are coalesced, so false positives are possible. If ``is_time`` is set, the columns are
    timestamps and the ranges are in epoch seconds.
    """
    lower_fmt, upper_fmt = "{}L", "{}L"
    if is_time:
        lower_fmt, upper_fmt = (
            "timestamp_seconds({}L)",
            "timestamp_micros({}L * 1000000 + 999999)",
        )
    predicates = [
        f"{until or column} >= {lower_fmt.format(lower)} AND {column} <= {upper_fmt.format(upper)}"
        for lower, upper in coalesce_ranges(ranges)
    ]
    return expr(" OR ".join(predicates) or "false")
