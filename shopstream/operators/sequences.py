"""Pattern matching over each key's events, ordered by ``ts`` and then ``seq``.

Rows with a null key or timestamp are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from shopstream.functions.filters import any_of, all_not_null
from shopstream.functions.time import shift
from shopstream.plans.timeline import Timeline, max_aggregate, least


def match_strict_sequence(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Column],
    within_s: float,
    inclusive: bool = False,
) -> DataFrame:
    """Match consecutive events that satisfy ``steps`` in order. Matches may overlap.

    The last event must occur less than ``within_s`` after the first, or at most that long if
    ``inclusive``. Returns the keys, ``first_seq``, ``last_seq``, ``first_ts`` and ``last_ts``.
    """
    if not steps:
        raise ValueError("a sequence needs at least one step")
    flags = [step.alias(f"meets_{index}") for index, step in enumerate(steps)]
    flagged = events.filter(all_not_null(*keys, "ts")).select(
        *keys, "ts", "seq", *flags
    )
    event = struct(*flagged.columns[len(keys) :])
    event_cols = [f"event_{index}" for index in range(len(steps))]
    matches = Timeline.of(flagged, keys).lag(event, *reversed(event_cols[:-1])).rows
    matches = matches.withColumn(event_cols[-1], event)
    for index, name in enumerate(event_cols):
        matches = matches.filter(col(name)[f"meets_{index}"])

    first = col(event_cols[0])
    deadline = shift(first["ts"], within_s)
    return matches.filter(
        col("ts") <= deadline if inclusive else col("ts") < deadline
    ).select(
        *keys,
        first["seq"].alias("first_seq"),
        col("seq").alias("last_seq"),
        first["ts"].alias("first_ts"),
        col("ts").alias("last_ts"),
    )


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    is_start: Column,
    is_end: Column,
    within_s: float,
) -> DataFrame:
    """Match each start event to the next end event, allowing other events in between.

    Returns the start rows with ``closed_ts`` set if the end event occurred less than ``within_s``
    later, and ``timeout_ts`` set otherwise. One end event may match several start events.
    """
    relevant = events.filter(all_not_null(*keys, "ts")).filter(is_start | is_end)
    timeline = Timeline.of(relevant, keys).following(
        closed_ts=least(when(is_end, col("ts")))
    )
    deadline = shift("ts", within_s)
    return (
        timeline.rows.filter(is_start)
        .withColumn("closed_ts", when(col("closed_ts") < deadline, col("closed_ts")))
        .withColumn("timeout_ts", when(col("closed_ts").isNull(), deadline))
    )


def count_funnel_steps(
    events: DataFrame, keys: Sequence[str], steps: Mapping[str, Column], by: str
) -> DataFrame:
    """Count the keys that reach each of the named steps in order, with no time limit.

    Each key is attributed to the ``by`` value of its earliest event matching the first step.
    """
    first_step, *later_steps = steps
    relevant = events.filter(all_not_null(*keys, "ts")).filter(any_of(steps.values()))
    timeline = Timeline.of(relevant, keys)
    step_reached = {first_step: steps[first_step]}
    for previous, name in zip(steps, later_steps):
        timeline = timeline.preceding(
            **{f"_past_{previous}": max_aggregate(step_reached[previous])}
        )
        step_reached[name] = steps[name] & col(f"_past_{previous}")

    aggs = [
        (count_if(reached) > 0).alias(name) for name, reached in step_reached.items()
    ]
    if by not in keys:
        aggs.append(
            F.min(when(steps[first_step], struct("ts", "seq", by)))[by].alias(by)
        )
    journeys = timeline.rows.groupBy(*keys).agg(*aggs).filter(col(first_step))
    return journeys.groupBy(by).agg(*[count_if(name).alias(name) for name in steps])
