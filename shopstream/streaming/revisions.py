"""Run a batch detector on a stream, reprocessing late events in event-time order."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shopstream.functions.filters import all_not_null
from shopstream.operators.changes import initial_changelog, compute_changelog
from shopstream.plans.lineage import materialize
from shopstream.sinks.tables import UpsertTable
from shopstream.streaming.deadlines import DeadlineBuffer
from shopstream.streaming.history import read_nearby_history
from shopstream.streaming.runner import Runner


@dataclass(frozen=True)
class Detector:
    """A function from events to results that needs only bounded history.

    Each result must depend only on the events with the same ``keys`` within ``reach_s`` of one
    event. For results that report a timeout, ``due`` is the deadline.
    """

    detect: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    reach_s: float
    due: Column | None = None


def maintain_detections(
    run: Runner,
    name: str,
    events_df: DataFrame,
    detector: Detector,
    results_table: UpsertTable,
) -> None:
    """Incrementally update ``results_table`` to match the detector's output on all events so far.

    The detector runs on the stored events near the new batch, with and without that batch, and the
    diff is applied. A late event can therefore both add and retract results. Boundary effects from
    reading partial history are the same in both runs and cancel out.
    """
    history_table = run.append_table(f"state/{name}", events_df.schema, time="ts")
    deadline_buffer = (
        None
        if detector.due is None
        else DeadlineBuffer(run, name, results_table, detector.due)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = history_table.append(batch_df, batch_id)
        if batch_id == 0:
            changes_df = initial_changelog(detector.detect(new_df))
        else:
            reach_s = math.ceil(2 * detector.reach_s)
            old_df = materialize(
                read_nearby_history(
                    history_table, new_df, detector.keys, reach_s, batch_id
                )
            )
            changes_df = compute_changelog(
                detector.detect(old_df), detector.detect(old_df.unionByName(new_df))
            )
        if deadline_buffer is None:
            results_table.apply(changes_df, batch_id)
        else:
            deadline_buffer.apply(changes_df, new_df, batch_id)

    run.each_batch(
        name, events_df.filter(all_not_null(*detector.keys, "ts")), process_batch
    )
