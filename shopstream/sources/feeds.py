"""Layouts, parsing and validation for the shop's log feeds.

Input is a table or stream of ``seq``, ``feed`` and ``line``. Lines are split at every separator,
with no quoting or trimming, and extra trailing fields are ignored.

An invalid line gets the first rejection reason that applies: ``unknown_feed``, ``not_text`` (the
line is null), ``too_few_fields``, ``bad_number`` or ``bad_time``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, raise_error, when

from shopstream.functions.filters import any_of, all_not_null

OnError = Literal["fail", "drop", "keep"]

# Valid timestamps fall in the years 1970 to 2099.
_VALID_EPOCH_RANGE_SQL = "BETWEEN 0 AND 4102444799"
# Matches every valid dd/MM value except the leap day.
_NON_LEAP_DAY_MONTH_PATTERN = (
    r"(0[1-9]|1\d|2[0-8])/(0[1-9]|1[0-2])|(29|30)/(0[13-9]|1[0-2])|31/(0[13578]|1[02])"
)

_REPLACED_COLUMNS = ("feed", "line", "ts")


class FieldType(NamedTuple):
    """Parsing and validation rules for a field type.

    ``read`` wraps a SQL string expression in SQL that parses it, yielding null for malformed input.
    Timestamps are parsed to epoch seconds. ``usual`` is a fast-path regex that matches only valid
    values; if it is None, the field accepts any text.
    """

    read: Callable[[str], str]
    usual: str | None = None


def _make_integer_parser(sql_type: str) -> Callable[[str], str]:
    # The cast alone would also accept surrounding whitespace.
    return (
        lambda text: rf"if({text} RLIKE r'\A[+-]?\d+\z', try_cast({text} AS {sql_type}), NULL)"
    )


def _parse_log_time(text: str) -> str:
    # Access log timestamps use the format dd/MM/yyyy:HH:mm:ss.
    pattern = r"\A\d\d/\d\d/\d{4}:\d\d:\d\d:[0-5]\d\z"
    day, month, year, hour, minute, second = (
        f"try_cast(substr({text}, {start}, {width}) AS INT)"
        for start, width in [(1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2)]
    )
    ts = f"try_make_timestamp_ltz({year}, {month}, {day}, {hour}, {minute}, {second}, 'Z')"
    return f"if({text} RLIKE r'{pattern}', unix_seconds({ts}), NULL)"


TEXT = FieldType(lambda text: text)
BIGINT = FieldType(_make_integer_parser("BIGINT"), r"-?[1-8]?\d{1,18}")
INT = FieldType(_make_integer_parser("INT"), r"-?\d{1,9}")
EPOCH_TIME = FieldType(_make_integer_parser("BIGINT"), r"[1-3]\d{9}")
LOG_TIME = FieldType(
    _parse_log_time,
    rf"({_NON_LEAP_DAY_MONTH_PATTERN})/20\d\d:([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
)


@dataclass(frozen=True)
class Feed:
    """A log file layout: ordered field names mapped to their types, or to None if unused."""

    name: str
    layout: Mapping[str, FieldType | None]
    separator: str = ","

    @property
    def usual_line(self) -> str:
        """Fast-path regex that matches most valid lines and never an invalid one."""
        any_field_pattern = f"[^{self.separator}]*+"
        field_patterns = [
            (field_type or TEXT).usual or any_field_pattern
            for field_type in self.layout.values()
        ]
        return rf"\A{self.separator.join(field_patterns)}({self.separator}|\z)"

    @property
    def split_sql(self) -> str:
        """SQL that splits ``line`` into fields, leaving any extra fields in one final element."""
        return f"split(line, '{self.separator}', {len(self.layout) + 1})"

    @property
    def values_sql(self) -> dict[str, str]:
        """SQL that parses each used field from the ``_fields`` array, keyed by field name."""
        return {
            name: field_type.read(f"get(_fields, {position})")
            for position, (name, field_type) in enumerate(self.layout.items())
            if field_type is not None
        }

    def reason_sql(self, value_exprs: Mapping[str, str]) -> str:
        """Build SQL for the rejection reason (null if valid) from ``_fields`` and parsed values."""
        numeric_fields = [
            name
            for name, field_type in self.layout.items()
            if field_type in (BIGINT, INT)
        ]
        return f"""CASE
            WHEN _fields IS NULL THEN 'not_text'
            WHEN size(_fields) < {len(self.layout)} THEN 'too_few_fields'
            {" ".join(f"WHEN {value_exprs[name]} IS NULL THEN 'bad_number'" for name in numeric_fields)}
            WHEN ({value_exprs["ts"]} {_VALID_EPOCH_RANGE_SQL}) IS NOT TRUE THEN 'bad_time' END"""


BEHAVIOR = Feed(
    "behavior",
    dict(user_id=BIGINT, item_id=BIGINT, category_id=INT, behavior=TEXT, ts=EPOCH_TIME),
)
AD = Feed(
    "ad", dict(user_id=BIGINT, ad_id=BIGINT, province=TEXT, city=TEXT, ts=EPOCH_TIME)
)
LOGIN = Feed("login", dict(user_id=BIGINT, ip=TEXT, login_state=TEXT, ts=EPOCH_TIME))
ORDER = Feed("order", dict(order_id=BIGINT, event_type=TEXT, tx_id=TEXT, ts=EPOCH_TIME))
RECEIPT = Feed("receipt", dict(tx_id=TEXT, pay_channel=TEXT, ts=EPOCH_TIME))
ACCESS = Feed(
    "access",
    dict(
        ip=TEXT,
        user_id=TEXT,
        auth=None,
        ts=LOG_TIME,
        zone=None,
        http_method=TEXT,
        url=TEXT,
    ),
    separator=" ",
)
FEEDS = {feed.name: feed for feed in (BEHAVIOR, AD, LOGIN, ORDER, RECEIPT, ACCESS)}


def parse_lines(
    lines_df: DataFrame, feed: Feed, on_error: OnError = "fail"
) -> DataFrame:
    """Parse one feed's lines, replacing ``feed`` and ``line`` with typed columns, ``ts`` last.

    An invalid line fails the job (``fail``), is dropped (``drop``), or is kept with nulls in its
    malformed fields (``keep``). ``keep`` adds ``reason`` and ``line``, both null for valid rows.
    """
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, got {on_error!r}"
        )
    value_exprs = feed.values_sql
    split_df = lines_df.filter(col("feed") == feed.name).withColumn(
        "_fields", expr(feed.split_sql)
    )
    reason = expr(feed.reason_sql({name: name for name in value_exprs}))
    parsed_df = _add_columns_without_inlining(split_df, value_exprs).withColumn(
        "reason", reason
    )

    ts = expr(f"timestamp_seconds(if(ts {_VALID_EPOCH_RANGE_SQL}, ts, NULL))").alias(
        "ts"
    )
    columns = [
        *[
            name
            for name in (*lines_df.columns, *value_exprs)
            if name not in _REPLACED_COLUMNS
        ],
        ts,
    ]
    is_valid = col("reason").isNull()
    if on_error == "keep":
        return parsed_df.select(
            *columns, "reason", when(~is_valid, col("line")).alias("line")
        )
    if on_error == "fail":
        message = format_string(
            "invalid %s line %s (%s): %s", "feed", "seq", "reason", "line"
        )
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    return parsed_df.filter(is_valid).select(*columns)


def rejects(lines_df: DataFrame, expected_feed: Feed | None = None) -> DataFrame:
    """Return invalid lines with their ``reason``, checking against ``expected_feed`` or all feeds.

    A fast-path regex accepts most lines; only the rest are split and parsed.
    """
    feeds = [expected_feed] if expected_feed else list(FEEDS.values())

    def build_case_sql(branch_sql: Callable[[Feed], str], default_sql: str) -> str:
        branches = " ".join(
            f"WHEN '{feed.name}' THEN {branch_sql(feed)}" for feed in feeds
        )
        return f"CASE feed {branches} ELSE {default_sql} END"

    matches_fast_path = any_of(
        (col("feed") == f.name) & col("line").rlike(f.usual_line) for f in feeds
    )
    fields = expr(build_case_sql(lambda feed: feed.split_sql, "NULL"))
    candidates_df = lines_df.filter(~matches_fast_path.eqNullSafe(True)).withColumn(
        "_fields", fields
    )
    reason = build_case_sql(
        lambda feed: feed.reason_sql(feed.values_sql), "'unknown_feed'"
    )
    return (
        _add_columns_without_inlining(candidates_df, {"reason": reason})
        .filter(all_not_null("reason"))
        .drop("_fields")
    )


def _add_columns_without_inlining(
    df: DataFrame, column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add columns via a generator so Catalyst cannot inline their SQL into downstream filters."""
    struct_fields = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")
