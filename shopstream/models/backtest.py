"""Time-based split for backtesting: train on earlier events and evaluate on the last day."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date

from shopstream.functions.time import DAY, date_at


@dataclass(frozen=True)
class BacktestSplit:
    """Events split at the start of their last UTC date, which is None if there are no events."""

    events: DataFrame
    last_date: date | None

    @property
    def target_date(self) -> Column:
        """The held-out date."""
        return lit(self.last_date).cast("date")

    @property
    def target_start(self) -> Column:
        """The start of the held-out date, in epoch seconds."""
        return unix_date(self.target_date).cast("long") * DAY

    @property
    def history(self) -> DataFrame:
        """The training events, from before the held-out date."""
        return self.events.filter(col("ts") < timestamp_seconds(self.target_start))

    @property
    def target(self) -> DataFrame:
        """The evaluation events, from the held-out date."""
        return self.events.filter(col("ts") >= timestamp_seconds(self.target_start))


def hold_out_last_day(events: DataFrame) -> BacktestSplit:
    """Split the events at the start of the latest event's date."""
    return BacktestSplit(events, events.agg(date_at(F.max("ts"))).first()[0])
