"""Filter predicates for views, page requests, campaign events, payments and failed logins.

String comparisons are exact, including case and whitespace: ``PV`` and ``pv `` are not views.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# URL suffixes of static assets, which are excluded from page requests.
ASSET_SUFFIXES = (".css", ".js", ".png", ".ico")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this is pushed down to scans."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def is_behavior(name: str) -> Column:
    """Match rows whose behavior is ``name``. A null behavior gives false rather than null."""
    return col("behavior").eqNullSafe(name)


def is_view() -> Column:
    """Match item views with a non-null timestamp."""
    return is_behavior("pv") & all_not_null("ts")


def is_page_request(asset_suffixes: Sequence[str] = ASSET_SUFFIXES) -> Column:
    """Match timestamped GET requests for non-asset URLs.

    Suffixes are checked against the full URL, so ``/a.css?v=1`` counts as a page.
    """
    url = col("url")
    is_asset = any_of(url.endswith(suffix) for suffix in asset_suffixes)
    return (
        (col("http_method") == "GET") & all_not_null("ts") & url.isNotNull() & ~is_asset
    )


def is_campaign_event(excluded: str = "UNINSTALL") -> Column:
    """Match timestamped campaign events whose behavior is null or differs from ``excluded``."""
    return ~is_behavior(excluded) & all_not_null("ts")


def is_payment() -> Column:
    """Match order events with a non-empty ``tx_id``, regardless of event type."""
    return col("tx_id") != ""


def is_failure() -> Column:
    """Match failed logins. A null state gives false rather than null."""
    return col("login_state").eqNullSafe("fail")
