"""Ordered processing for streams whose results depend on arrival order.

Spark orders files by modification time, which may not match ``seq``, and consecutive rows may span
files. Each micro-batch therefore only discovers the new files. Their rows are then read directly
in *steps*: consecutive ``seq`` ranges of bounded size, each committed independently.
"""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from shopstream.operators.lateness import with_max_event_time
from shopstream.plans.lineage import materialize
from shopstream.sources.archive import read_files, stream_files
from shopstream.sources.feeds import FEEDS, Feed, parse_lines, rejects
from shopstream.streaming.runner import LINES_SCHEMA, Runner, filter_by_feed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OrderedBatch:
    """A step's rows and the maximum event time before and after it, in epoch microseconds."""

    rows: DataFrame
    clock_before: int | None
    clock_after: int | None

    def clocked(self) -> DataFrame:
        """Return the rows with ``clock``, the running maximum event time across steps."""
        previous_clock = timestamp_micros(lit(self.clock_before).cast("long"))
        return with_max_event_time(self.rows).withColumn(
            "clock", greatest("clock", previous_clock)
        )


# Callback invoked for steps 0, 1, 2 and so on. An interrupted step is replayed.
OrderedStep = Callable[[OrderedBatch, int], None]


def process_table_in_order(
    run: Runner,
    name: str,
    source: str,
    schema: str,
    process_step: OrderedStep,
    where: str = "true",
) -> None:
    """Pass the Parquet rows matching ``where`` to ``process_step`` in ``seq`` order.

    Rows that arrive after a higher ``seq`` has been processed are treated as new arrivals.
    """
    _Backlog(run, source, schema, expr(where), lambda df: df, process_step).follow(name)


def process_feed_in_order(
    run: Runner, name: str, source: str, feed: Feed, process_step: OrderedStep
) -> None:
    """Parse and process a feed in ``seq`` order, writing invalid lines to ``<feed>_rejects``."""
    _create_feed_backlog(
        run, run.lines_table(source, feed.name), feed, process_step
    ).follow(name)


def process_feeds_in_order(
    run: Runner, source: str, handlers: Mapping[str, OrderedStep], min_steps: int = 1
) -> None:
    """Process several feeds concurrently, each in ``seq`` order with its own event-time clock.

    ``handlers`` is keyed by feed name. New input is split into at least ``min_steps`` steps,
    provided it has that many lines.
    """
    table_path = run.lines_table(source)
    for name, process_step in handlers.items():
        backlog = _create_feed_backlog(run, table_path, FEEDS[name], process_step)
        replace(backlog, min_steps=min_steps, prefix=f"{name}_").follow(name)


def _create_feed_backlog(
    run: Runner, table_path: str, feed: Feed, process_step: OrderedStep
) -> "_Backlog":
    run.write(
        f"{feed.name}_rejects",
        rejects(filter_by_feed(run.stream(table_path, LINES_SCHEMA), feed.name), feed),
    )

    def parse_and_materialize(lines_df: DataFrame) -> DataFrame:
        return materialize(
            parse_lines(filter_by_feed(lines_df, feed.name), feed, on_error="drop")
        )

    return _Backlog(
        run,
        table_path,
        LINES_SCHEMA,
        col("feed") == feed.name,
        parse_and_materialize,
        process_step,
    )


@dataclass(frozen=True)
class _Backlog:
    run: Runner
    source: str
    schema: str
    is_wanted: Column
    prepare: Callable[[DataFrame], DataFrame]
    step: OrderedStep
    min_steps: int = 1
    prefix: str = ""

    @property
    def _plans(self) -> str:
        return f"{self.prefix}steps"

    @property
    def _progress(self) -> str:
        return f"{self.prefix}arrivals"

    def follow(self, name: str) -> None:
        stream_df = stream_files(self.run.streams, self.source, self.schema).filter(
            self.is_wanted
        )
        self.run.each_batch(
            name, stream_df.select("seq", "_metadata.file_path"), self._work_off
        )

    def _work_off(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.run.remembers(self._plans, batch_id):
            self.run.remember(self._plans, batch_id, self._plan(batch_df, batch_id))
        plan = self.run.recall(self._plans, batch_id + 1, default=None)
        steps = list(enumerate(pairwise(plan["cuts"]), plan["first_step"]))
        committed_ids = [
            step_id
            for step_id, _ in steps
            if self.run.remembers(self._progress, step_id)
        ]
        if not (
            steps := [
                step for step in steps if step[0] > max(committed_ids, default=-1)
            ]
        ):
            return
        df = read_files(self.run.spark, self.source, self.schema)
        df = df.filter(col("_metadata.file_path").isin(plan["files"]) & self.is_wanted)
        for step_id, (after_seq, last_seq) in steps:
            self._take(
                df.filter(col("seq").between(after_seq + 1, last_seq)),
                step_id,
                after_seq,
                last_seq,
            )

    def _plan(self, batch_df: DataFrame, batch_id: int) -> dict:
        """Return the new files and their steps' ``seq`` bounds (start exclusive, end inclusive)."""
        previous_plan = self.run.recall(
            self._plans, batch_id, default={"first_step": 0, "cuts": []}
        )
        file_stats_df = batch_df.groupBy("file_path").agg(
            count("*"), F.min("seq"), F.max("seq")
        )
        files, row_counts, min_seqs, max_seqs = (
            list(zip(*file_stats_df.collect())) or [()] * 4
        )
        num_steps = max(
            math.ceil(sum(row_counts) / self.run.rows_per_step), self.min_steps
        )
        if self.run.files_per_batch:
            num_steps = max(num_steps, math.ceil(len(files) / self.run.files_per_batch))
        boundaries = {min(min_seqs) - 1, max(max_seqs)} if files else set()
        if files and num_steps > 1:
            quantiles = [step / num_steps for step in range(1, num_steps)]
            boundaries |= set(
                batch_df.agg(
                    percentile_approx("seq", quantiles, 100 * num_steps)
                ).first()[0]
            )
        first_step = previous_plan["first_step"] + len(previous_plan["cuts"][1:])
        return {"first_step": first_step, "cuts": sorted(boundaries), "files": files}

    def _take(
        self, raw_df: DataFrame, step_id: int, after_seq: int, last_seq: int
    ) -> None:
        max_processed_seq, clock = self.run.recall(
            self._progress, step_id, default=[after_seq, None]
        )
        if after_seq < max_processed_seq:
            log.warning(
                "seq %d landed after %d and counts as arriving now",
                after_seq + 1,
                max_processed_seq,
            )
        df = self.prepare(raw_df)
        new_clock = df.agg(greatest(F.max(unix_micros("ts")), lit(clock))).first()[0]
        self.step(OrderedBatch(df, clock, new_clock), step_id)
        self.run.remember(
            self._progress, step_id, [max(max_processed_seq, last_seq), new_clock]
        )
