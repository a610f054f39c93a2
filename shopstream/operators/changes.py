"""Compute and replay changelogs between snapshots of a result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def initial_changelog(df: DataFrame) -> DataFrame:
    """Return the changelog for an initial snapshot, with every row marked as an addition."""
    return df.select(lit(True).alias("is_add"), "*")


def compute_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the retractions (``is_add`` false) and additions that turn ``before`` into ``after``.

    Neither snapshot may contain duplicates. Whole rows are compared with null-safe equality.
    """
    row = struct(*after.columns)
    old, new = col("_old"), col("_new")
    return (
        before.select(row.alias("_old"))
        .join(after.select(row.alias("_new")), old == new, "full")
        .filter(old.isNull() | new.isNull())
        .select(new.isNotNull().alias("is_add"), coalesce(new, old).alias("_row"))
        .select("is_add", "_row.*")
    )


def replay_changelog(changes: DataFrame) -> DataFrame:
    """Rebuild the current snapshot by keeping rows with more additions than retractions."""
    data_cols = [name for name in changes.columns if name != "is_add"]
    net_count = F.sum(when(col("is_add"), 1).otherwise(-1)).alias("_balance")
    return (
        changes.groupBy(*data_cols)
        .agg(net_count)
        .filter("_balance > 0")
        .select(*data_cols)
    )
