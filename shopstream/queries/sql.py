"""DuckDB SQL fragments shared by the query definitions.

Relations built here have two extra event-time columns: ``us`` (epoch microseconds) and ``s``
(epoch seconds, rounded down).
"""


def floor_to(value: str, step: int) -> str:
    """Build an expression that rounds ``value`` down to a multiple of ``step``."""
    return f"(({value}) - (({value}) % {step} + {step}) % {step})"


def seconds(micros: str) -> str:
    """Build an expression that converts microseconds to seconds, rounding down."""
    return f"({floor_to(micros, 1_000_000)} // 1000000)"


def utc_date(epoch_seconds: str) -> str:
    """Build an expression that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({floor_to(epoch_seconds, 86400)} // 86400)::INTEGER)"


def with_epoch_times(table: str) -> str:
    """Build a subquery that replaces a typed table's ``ts`` column with ``us`` and ``s``."""
    return f"(SELECT * EXCLUDE (ts), epoch_us(ts) AS us, {seconds('us')} AS s FROM {table})"


def select_rows(relation: str) -> str:
    """Build a query that selects a relation's rows with ``ts`` in epoch seconds."""
    return f"SELECT * EXCLUDE (s, us), s AS ts FROM {relation}"


def windows(size: int, slide: int) -> str:
    """Build a lateral UNNEST that yields the ``window_end`` of each window containing a row."""
    return f"UNNEST(range({floor_to('s', slide)} + {size}, s, -{slide})) AS ends(window_end)"


def top(
    counts_sql: str,
    tiebreaker: str,
    n: int,
    groups: str = "window_end",
    score: str = "cnt",
) -> str:
    """Build a query that selects the top ``n`` rows per group and adds their ``rank``."""
    return f"""
SELECT {groups}, row_number() OVER (PARTITION BY {groups} ORDER BY {score} DESC, {tiebreaker}) AS rank,
    * EXCLUDE ({groups})
FROM ({counts_sql}) QUALIFY rank <= {n}"""


def clocked(relation: str) -> str:
    """Build a subquery that adds ``clock``, the maximum ``us`` of all earlier-arriving rows."""
    window_spec = "ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"(SELECT *, max(us) OVER ({window_spec}) AS clock FROM {relation})"


def _parse_integer(position: int, sql_type: str = "BIGINT") -> str:
    field = f"fields[{position}]"
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), TRY_CAST({field} AS {sql_type}), NULL)"


_LOG_TIME = """CASE
    WHEN strftime(try_strptime(fields[4], '%d/%m/%Y:%H:%M:%S'), '%d/%m/%Y:%H:%M:%S') = fields[4]
    THEN epoch_us(try_strptime(fields[4], '%d/%m/%Y:%H:%M:%S')) // 1000000 END"""

# Feed name -> (field count, non-time column expressions, event-time expression).
_LAYOUTS = {
    "behavior": (
        5,
        {
            "user_id": _parse_integer(1),
            "item_id": _parse_integer(2),
            "category_id": _parse_integer(3, "INTEGER"),
            "behavior": "fields[4]",
        },
        _parse_integer(5),
    ),
    "ad": (
        5,
        {
            "user_id": _parse_integer(1),
            "ad_id": _parse_integer(2),
            "province": "fields[3]",
            "city": "fields[4]",
        },
        _parse_integer(5),
    ),
    "login": (
        4,
        {"user_id": _parse_integer(1), "ip": "fields[2]", "login_state": "fields[3]"},
        _parse_integer(4),
    ),
    "order": (
        4,
        {
            "order_id": _parse_integer(1),
            "event_type": "fields[2]",
            "tx_id": "fields[3]",
        },
        _parse_integer(4),
    ),
    "receipt": (
        3,
        {"tx_id": "fields[1]", "pay_channel": "fields[2]"},
        _parse_integer(3),
    ),
    "access": (
        7,
        {
            "ip": "fields[1]",
            "user_id": "fields[2]",
            "http_method": "fields[6]",
            "url": "fields[7]",
        },
        _LOG_TIME,
    ),
}


def parsed_feed(feed: str) -> str:
    """Build a subquery that parses all lines of a feed and sets ``reason`` on invalid ones."""
    field_count, columns, time_expr = _LAYOUTS[feed]
    separator = " " if feed == "access" else ","
    return f"""(
    SELECT seq, {", ".join(f"{value} AS {name}" for name, value in columns.items())}, {time_expr} AS s,
        feed, line,
        CASE WHEN len(fields) < {field_count} THEN 'too_few_fields'
            WHEN {" OR ".join(f"{name} IS NULL" for name in columns)} THEN 'bad_number'
            WHEN s IS NULL OR s NOT BETWEEN 0 AND 4102444799 THEN 'bad_time' END AS reason
    FROM (SELECT *, string_split(line, '{separator}') AS fields FROM feed_lines)
    WHERE feed = '{feed}')"""


def valid_feed(feed: str) -> str:
    """Build a subquery that parses a feed and keeps only the valid lines."""
    return f"""(
    SELECT * EXCLUDE (feed, line, reason), CASE WHEN reason IS NULL THEN s * 1000000 END AS us
    FROM {parsed_feed(feed)} WHERE reason IS NULL)"""


HOUR_END = f"({floor_to('s', 3600)} + 3600)"
CLICK_DATE = utc_date("s + 28800")

# Page views from the archive and from the raw feed lines, respectively.
VIEWS = f"(FROM {with_epoch_times('behavior_events')} WHERE behavior = 'pv' AND s IS NOT NULL)"
FEED_VIEWS = f"(FROM {valid_feed('behavior')} WHERE behavior = 'pv')"

# Deduplicated topic messages, with the payload decoded as UTF-8 (NULL if invalid).
MESSAGES = """(
    SELECT DISTINCT partition_id, msg_offset, TRY(decode(payload)) AS line, broker_ts
    FROM behavior_topic)"""
