"""Session settings that control plan selection. They never affect query results."""

from pyspark.sql import SparkSession

# Minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS = "spark.shopstream.minSliceRows"
# Maximum measured size at which a lookup table is broadcast.
BROADCAST_BYTES = "spark.shopstream.broadcastBytes"
# Estimated total size of the window counts at which a ranking starts to prefilter candidates.
SHORTLIST_BYTES = "spark.shopstream.shortlistBytes"

_DEFAULTS = {
    MIN_SLICE_ROWS: 1000,
    BROADCAST_BYTES: 32 * 2**20,
    SHORTLIST_BYTES: 128 * 2**20,
}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for one of the settings above, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_window_group_limit(spark: SparkSession) -> int:
    """Return the largest per-group top-N limit that Spark applies map-side, before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with a copy of the settings, which can be changed in isolation."""
    session = spark.newSession()
    # A builder that reuses a session can add core settings to it, which ``conf.set`` would reject.
    sql_conf = session._jsparkSession.sessionState().conf()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        sql_conf.setConfString(name, value)
    return session


def with_fixed_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone the session with AQE disabled, to avoid replanning a long, fixed plan after each stage."""
    session = clone_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    # Without AQE, a broadcast has to wait for all upstream stages, so disable its timeout.
    session.conf.set("spark.sql.broadcastTimeout", "-1")
    return session
