"""Streaming jobs that enforce the daily cap on ad clicks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from shopstream.analytics import ads
from shopstream.analytics.ads import AD_WINDOWS, CAP_KEY, DAILY_CAP, ClickCap
from shopstream.functions.time import DAY
from shopstream.operators.changes import initial_changelog, compute_changelog
from shopstream.operators.windows import SlidingWindows
from shopstream.plans.lineage import materialize
from shopstream.plans.skew import LookupTable
from shopstream.plans.timeline import Timeline
from shopstream.sinks.tables import AppendTable, UpsertTable
from shopstream.sources.archive import SCHEMAS
from shopstream.sources.feeds import AD
from shopstream.streaming.clock import OrderedBatch, process_table_in_order
from shopstream.streaming.history import (
    read_current_rows,
    add_stored_value,
    get_affected_periods,
    join_stored_rows,
)
from shopstream.streaming.merges import merge_action, merge_into
from shopstream.streaming.panes import PaneLog
from shopstream.streaming.runner import Runner

_CAP_KEY_SCHEMA = "user_id BIGINT, ad_id BIGINT, click_date DATE"
_BY_DAY_AND_USER = {"time": "day_start", "sorted_by": "user_id"}


class EarliestClicks:
    """State table of the passed and warned clicks per user, ad and day, ranked by event time.

    A late click can evict a stored click, but a dropped click can never qualify again, so the
    cap bounds the state size even for bots.
    """

    def __init__(self, run: Runner, cap: ClickCap):
        schema = f"{_CAP_KEY_SCHEMA}, seq BIGINT, province STRING, ts TIMESTAMP, status STRING"
        schema += ", day_start BIGINT"
        self._table = run.upsert_table(
            "state/earliest_clicks", schema, ["seq"], **_BY_DAY_AND_USER
        )
        self._cap = cap

    def add(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Apply the cap to a micro-batch and return the changelog of passed and warned clicks."""
        new_clicks = ads.earliest_clicks(clicks.drop("city"), self._cap).drop(
            "click_no"
        )
        new_clicks = new_clicks.withColumn("day_start", _day_start())
        if batch_id == 0:
            return self._table.apply(initial_changelog(new_clicks), batch_id)
        new_clicks = materialize(new_clicks)
        periods = get_affected_periods(new_clicks, col("day_start"))
        before = materialize(
            read_current_rows(self._table, new_clicks, CAP_KEY, batch_id, periods)
        )
        after = ads.earliest_clicks(before.unionByName(new_clicks), self._cap).select(
            before.columns
        )
        return self._table.apply(compute_changelog(before, after), batch_id)


class DailyCounts:
    """State table of click counts per user, ad and day."""

    def __init__(self, run: Runner, cap: ClickCap):
        schema = (
            f"{_CAP_KEY_SCHEMA}, day_start BIGINT, clicks BIGINT, clicks_before BIGINT"
        )
        self._table = run.upsert_table(
            "state/daily_counts", schema, CAP_KEY, **_BY_DAY_AND_USER
        )
        self._cap = cap

    def add(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch to the counts and return ``clicks_before`` and ``clicks`` per affected key."""
        batch_counts = ads.daily_clicks(clicks, self._cap).withColumn(
            "day_start", _day_start()
        )
        count_cols = {
            "clicks": add_stored_value("clicks"),
            "clicks_before": zeroifnull("stored.clicks"),
        }
        updated_counts = join_stored_rows(
            self._table, batch_counts, batch_id
        ).withColumns(count_cols)
        return self._table.upsert(updated_counts, batch_id)


def ad_province(
    run: Runner,
    source: str,
    *,
    cap: ClickCap = DAILY_CAP,
    windows: SlidingWindows = AD_WINDOWS,
) -> UpsertTable:
    """Count the ad clicks within the daily cap per province and sliding window.

    Writes ``province_counts``, and ``warnings`` with one row per user, ad and day over the cap.
    """
    run.pin("ad_province", cap=cap, windows=windows)
    click_state = EarliestClicks(run, cap)
    panes = PaneLog(run, {"province": "STRING"}, windows)
    schema = "window_end BIGINT, province STRING, cnt BIGINT"
    counts = run.upsert_table("province_counts", schema, ["window_end", "province"])
    warnings = run.upsert_table(
        "warnings",
        f"{_CAP_KEY_SCHEMA}, seq BIGINT, ts TIMESTAMP, message STRING",
        CAP_KEY,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changes = click_state.add(batch, batch_id)
        warned = changes.filter("status = 'warned'")
        warnings.apply(warned.select("is_add", *ads.warning_columns(cap)), batch_id)

        passed = changes.filter("status = 'passed'").groupBy(
            "province", *windows.pane()
        )
        deltas = passed.agg(F.sum(when(col("is_add"), 1).otherwise(-1)).alias("cnt"))
        totals = panes.totals(panes.store(deltas, batch_id), batch_id)
        counts.apply(totals.withColumn("is_add", col("cnt") > 0), batch_id)

    run.each_batch("province_counts", run.events(source, AD), process_batch)
    return counts


def cap_clicks_live(
    run: Runner, source: str, *, cap: ClickCap = DAILY_CAP
) -> AppendTable:
    """Classify clicks from typed files as passed, warned or dropped, in arrival order.

    Writes ``clicks``, partitioned by status. A click's status is never updated.
    """
    run.pin("cap_clicks_live", cap=cap)
    daily_counts = DailyCounts(run, cap)
    schema = f"seq BIGINT, {_CAP_KEY_SCHEMA}, click_no BIGINT, status STRING"
    table = run.append_table("clicks", schema, label="status")

    def process_batch(batch: OrderedBatch, batch_id: int) -> None:
        clicks = ads.with_click_date(batch.rows, cap)
        prior_counts = daily_counts.add(clicks, batch_id).filter("clicks_before > 0")
        numbered = Timeline.of(clicks, CAP_KEY, ["seq"]).numbered("nth").rows
        count_lookup = LookupTable(
            prior_counts.select(*CAP_KEY, "clicks_before"), CAP_KEY
        )
        joined = count_lookup.join(numbered, "left")
        ranked = joined.withColumn("click_no", zeroifnull("clicks_before") + col("nth"))
        table.append(ranked.withColumn("status", cap.status()), batch_id)

    process_table_in_order(run, "clicks", source, SCHEMAS["ad_clicks"], process_batch)
    return table


def merge_blacklist(
    run: Runner, archive: str, source: str, *, cap: ClickCap = DAILY_CAP
) -> UpsertTable:
    """Backfill ``blacklist`` from archived clicks, then incrementally merge newly landed lines.

    The table has one row per user and ad that ever exceeded the cap. Archived and new clicks from
    the same day count toward the same total.
    """
    run.pin("merge_blacklist", cap=cap)
    daily_counts = DailyCounts(run, cap)
    key_cols = ["user_id", "ad_id"]
    table = run.upsert_table(
        "blacklist",
        "user_id BIGINT, ad_id BIGINT, first_date DATE, last_date DATE, listed_days BIGINT, "
        "dropped_clicks BIGINT, merge_action STRING",
        key_cols,
        sorted_by="user_id",
    )

    def merge_batch(clicks: DataFrame, batch_id: int) -> None:
        over_cap = daily_counts.add(clicks, batch_id).filter(col("clicks") > cap.clicks)
        newly_dropped = col("clicks") - greatest("clicks_before", lit(cap.clicks))
        batch_stats = over_cap.groupBy(*key_cols).agg(
            F.min("click_date").alias("first_date"),
            F.max("click_date").alias("last_date"),
            count_if(col("clicks_before") <= cap.clicks).alias("listed_days"),
            F.sum(newly_dropped).alias("dropped_clicks"),
        )
        merged = join_stored_rows(table, batch_stats, batch_id).select(
            *key_cols,
            least("first_date", "stored.first_date").alias("first_date"),
            greatest("last_date", "stored.last_date").alias("last_date"),
            add_stored_value("listed_days"),
            add_stored_value("dropped_clicks"),
            merge_action(batch_id),
        )
        table.upsert(merged, batch_id)

    merge_into(run, table, merge_batch, archive, source, AD)
    return table


def _day_start() -> Column:
    return unix_date("click_date").cast("long") * DAY
