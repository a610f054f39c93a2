"""Page view and visitor counts per window. Jobs read behavior log lines unless noted otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from shopstream.analytics import traffic
from shopstream.functions.filters import is_view, all_not_null
from shopstream.functions.hashing import BITMAP_BITS, HASH_MULTIPLIER
from shopstream.functions.time import DAY, HOUR, epoch_date
from shopstream.operators import bloom
from shopstream.operators.changes import initial_changelog
from shopstream.operators.windows import tumbling_count
from shopstream.plans.lineage import materialize
from shopstream.sinks.tables import END_OF_TIME, UpsertTable
from shopstream.sources.archive import SCHEMAS
from shopstream.sources.feeds import BEHAVIOR
from shopstream.streaming.history import (
    read_current_rows,
    drop_already_stored,
    add_stored_value,
    join_stored_rows,
)
from shopstream.streaming.merges import merge_action, merge_into
from shopstream.streaming.runner import Runner

_KEY = ["window_end"]


class SeenVisitors:
    """State table of the users seen in each window, used to deduplicate visitors across batches."""

    def __init__(self, run: Runner):
        schema = "window_end BIGINT, user_id BIGINT"
        self._seen = run.append_table("state/visitors", schema, time="window_end")

    def add(self, visits: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch's distinct visits and return those not seen in earlier batches."""
        new_visits = drop_already_stored(self._seen, visits, visits.columns, batch_id)
        return self._seen.append(new_visits, batch_id)


class FirstSeenDates:
    """State table of the day on which each user was counted as a new visitor."""

    def __init__(self, run: Runner):
        schema = "user_id BIGINT, window_end BIGINT"
        self._days = run.upsert_table(
            "state/first_days", schema, ["user_id"], time="window_end"
        )

    def add(
        self, first_visits: DataFrame, new_users: DataFrame, batch_id: int
    ) -> DataFrame:
        """Apply and return a changelog that adds new users and backdates existing ones.

        ``first_visits`` holds each user's earliest day in the batch. Only state for later days is
        read.
        """
        changes = initial_changelog(new_users)
        if (
            batch_id > 0
            and (earliest := first_visits.agg(F.min("window_end")).first()[0])
            is not None
        ):
            later_periods = [(earliest + DAY, END_OF_TIME)]
            stored = read_current_rows(
                self._days, first_visits, ["user_id"], batch_id, later_periods
            )
            backdated = stored.join(
                first_visits.withColumnRenamed("window_end", "earlier"), "user_id"
            )
            changelog_expr = (
                "stack(2, false, window_end, true, earlier) AS (is_add, window_end)"
            )
            backdated = backdated.filter("earlier < window_end").selectExpr(
                "user_id", changelog_expr
            )
            changes = changes.unionByName(backdated)
        return self._days.apply(changes, batch_id)


def page_views(run: Runner, source: str, *, size_s: int = HOUR) -> UpsertTable:
    """Maintain ``page_views``, the site-wide view count per window."""
    run.pin("page_views", size_s=size_s)
    table = run.upsert_table("page_views", "window_end BIGINT, cnt BIGINT", _KEY)
    totals = traffic.page_views(run.events(source, BEHAVIOR), size_s)
    run.each_batch("page_views", totals, table.upsert, mode="update", few_keys=True)
    return table


def unique_visitors(run: Runner, source: str, *, size_s: int = HOUR) -> UpsertTable:
    """Maintain ``unique_visitors``, the exact count of distinct users with a view per window."""
    run.pin("unique_visitors", size_s=size_s)
    table = _visitors_table(run)
    seen_visitors = SeenVisitors(run)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = traffic.count_visitors(
            seen_visitors.add(traffic.distinct_period_visitors(batch, size_s), batch_id)
        )
        table.upsert(
            join_stored_rows(table, deltas, batch_id).select(
                *_KEY, add_stored_value("uv")
            ),
            batch_id,
        )

    run.each_batch("unique_visitors", run.events(source, BEHAVIOR), process_batch)
    return table


def unique_visitors_bitmap(
    run: Runner,
    source: str,
    *,
    size_s: int = HOUR,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> UpsertTable:
    """Estimate unique visitors in bounded memory from the set bits in a bitmap of hashed user ids.

    Writes each window's bitmap to ``bitmaps`` and its count to ``unique_visitors``.
    """
    run.pin("unique_visitors_bitmap", size_s=size_s, bits=bits, multiplier=multiplier)
    table = _visitors_table(run)
    schema = "window_end BIGINT, word BIGINT, bits BIGINT"
    layout = {"time": "window_end", "sorted_by": "word"}
    bitmaps = run.upsert_table("bitmaps", schema, [*_KEY, "word"], **layout)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bitmap_words = traffic.visitor_bitmaps(batch, size_s, bits, multiplier)
        if batch_id == 0:
            new_bits = bitmaps.upsert(bitmap_words, batch_id)
        else:
            bitmap_words = join_stored_rows(bitmaps, bitmap_words, batch_id).selectExpr(
                *_KEY,
                "word",
                "zeroifnull(stored.bits) AS before",
                "bits & ~before AS bits",
            )
            new_bits = materialize(bitmap_words.filter("bits != 0"))
            bitmaps.upsert(new_bits.withColumn("bits", expr("bits | before")), batch_id)
        deltas = join_stored_rows(
            table, traffic.count_bitmap_visitors(new_bits), batch_id
        )
        table.upsert(deltas.select(*_KEY, add_stored_value("uv")), batch_id)

    run.each_batch("bitmaps", run.events(source, BEHAVIOR), process_batch)
    return table


def merge_hourly_traffic(run: Runner, archive: str, source: str) -> UpsertTable:
    """Backfill ``hourly_traffic`` from archived behavior events, then merge in new log lines.

    Only hours with new views are rewritten. A visitor present in both inputs is counted once.
    """
    run.pin("merge_hourly_traffic")
    schema = "window_end BIGINT, pv BIGINT, uv BIGINT, merge_action STRING"
    table = run.upsert_table("hourly_traffic", schema, _KEY, time="window_end")
    seen_visitors = SeenVisitors(run)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        views_by_user = materialize(
            tumbling_count(batch.filter(is_view()), ["user_id"], HOUR)
        )
        view_counts = views_by_user.groupBy(*_KEY).agg(F.sum("cnt").alias("pv"))
        visits = views_by_user.filter(all_not_null("user_id")).drop("cnt")
        visitor_counts = traffic.count_visitors(seen_visitors.add(visits, batch_id))
        deltas = view_counts.join(visitor_counts, _KEY, "left").fillna(0)
        output_cols = [
            add_stored_value("pv"),
            add_stored_value("uv"),
            merge_action(batch_id),
        ]
        table.upsert(
            join_stored_rows(table, deltas, batch_id).select(*_KEY, *output_cols),
            batch_id,
        )

    merge_into(run, table, merge_batch, archive, source, BEHAVIOR)
    return table


def visitor_sketches(run: Runner, source: str, *, precision: int = 14) -> UpsertTable:
    """Maintain ``sketches``, mergeable hourly distinct-user sketches, from typed behavior files.

    ``analytics.traffic.roll_up_sketches`` estimates longer periods from this table alone.
    """
    run.pin("visitor_sketches", precision=precision)
    table = run.upsert_table("sketches", "window_end BIGINT, sketch BINARY", _KEY)
    sketches = traffic.hourly_sketches(
        run.stream(source, SCHEMAS["behavior_events"]), precision
    )
    run.each_batch("sketches", sketches, table.upsert, mode="update", few_keys=True)
    return table


def new_visitors(run: Runner, source: str) -> UpsertTable:
    """Maintain ``daily_visitors``, the exact visitor count per day and how many were new.

    Reads typed behavior files. Known users are tracked in the Bloom filter ``seen``, at a few bytes
    each, so a batch does not scan earlier days. False positives may misclassify a few new users per
    thousand as returning. If late data shows a visit before a user's first-seen date, the user is
    counted as new on that earlier day instead.
    """
    run.pin("new_visitors")
    schema = "visit_date DATE, uv BIGINT, new_visitors BIGINT"
    table = run.upsert_table("daily_visitors", schema, ["visit_date"])
    bloom_table = run.append_table("seen", bloom.SCHEMA)
    seen_visitors = SeenVisitors(run)
    first_seen_dates = FirstSeenDates(run)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        visits = seen_visitors.add(
            traffic.distinct_period_visitors(batch, DAY), batch_id
        )
        first_visits = visits.groupBy("user_id").agg(
            F.min("window_end").alias("window_end")
        )
        new_users = materialize(
            bloom.filter_definitely_absent(
                first_visits, "user_id", bloom_table.read(batch_id)
            )
        )
        num_known_users = (
            run.recall("known_users", batch_id, default=0) + new_users.count()
        )
        run.remember("known_users", batch_id, num_known_users)
        bloom_table.append(
            bloom.build(new_users, "user_id", bloom.compute_num_words(num_known_users)),
            batch_id,
        )

        net_change = F.sum(when(col("is_add"), 1).otherwise(-1)).alias("new_visitors")
        new_user_deltas = (
            first_seen_dates.add(first_visits, new_users, batch_id)
            .groupBy(*_KEY)
            .agg(net_change)
        )
        deltas = (
            traffic.count_visitors(visits).join(new_user_deltas, _KEY, "full").fillna(0)
        )
        deltas = deltas.withColumn("visit_date", epoch_date(col("window_end") - DAY))
        output_cols = [
            "visit_date",
            add_stored_value("uv"),
            add_stored_value("new_visitors"),
        ]
        table.upsert(
            join_stored_rows(table, deltas, batch_id).select(*output_cols), batch_id
        )

    views = traffic.visitor_views(run.stream(source, SCHEMAS["behavior_events"]))
    run.each_batch(
        "daily_visitors", views.select("user_id", "behavior", "ts"), process_batch
    )
    return table


def _visitors_table(run: Runner) -> UpsertTable:
    return run.upsert_table(
        "unique_visitors", "window_end BIGINT, uv BIGINT", _KEY, time=_KEY[0]
    )
