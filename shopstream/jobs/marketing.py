"""Streaming campaign counts from typed marketing event files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopstream.analytics.marketing import (
    CAMPAIGN_WINDOWS,
    EXCLUDED_BEHAVIOR,
    label_totals,
)
from shopstream.functions.filters import is_campaign_event
from shopstream.operators.windows import SlidingWindows, count_panes
from shopstream.sinks.tables import UpsertTable
from shopstream.sources.archive import SCHEMAS
from shopstream.streaming.panes import PaneLog
from shopstream.streaming.runner import Runner


def marketing_by_channel(
    run: Runner,
    source: str,
    *,
    windows: SlidingWindows = CAMPAIGN_WINDOWS,
    excluded: str = EXCLUDED_BEHAVIOR,
) -> UpsertTable:
    """Maintain ``campaign_counts``: event counts per sliding window, channel and behavior."""
    run.pin("marketing_by_channel", windows=windows, excluded=excluded)
    return _run_window_counts(run, source, ["channel", "behavior"], windows, excluded)


def marketing_total(
    run: Runner,
    source: str,
    *,
    windows: SlidingWindows = CAMPAIGN_WINDOWS,
    excluded: str = EXCLUDED_BEHAVIOR,
) -> UpsertTable:
    """Maintain ``campaign_counts``: event counts per sliding window across all channels."""
    run.pin("marketing_total", windows=windows, excluded=excluded)
    return _run_window_counts(run, source, [], windows, excluded)


def _run_window_counts(
    run: Runner,
    source: str,
    keys: Sequence[str],
    windows: SlidingWindows,
    excluded: str,
) -> UpsertTable:
    schema = "window_end BIGINT, channel STRING, behavior STRING, cnt BIGINT"
    table = run.upsert_table("campaign_counts", schema, ["window_end", *keys])
    panes = PaneLog(run, dict.fromkeys(keys, "STRING"), windows)

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        totals = panes.totals(
            panes.store(count_panes(batch, keys, windows), batch_id), batch_id
        )
        table.upsert(totals if keys else label_totals(totals), batch_id)

    events = run.stream(source, SCHEMAS["marketing_events"]).filter(
        is_campaign_event(excluded)
    )
    run.each_batch("campaign_counts", events.select(*keys, "ts"), update_counts)
    return table
