"""Iterative graph algorithms as joins and aggregations, with their lineage cut between passes."""

import sys
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    every,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    stack,
    xxhash64,
)

from shopstream.plans.lineage import materialize, stage, unstage
from shopstream.plans.settings import (
    BROADCAST_BYTES,
    get_setting,
    with_fixed_partitions,
)
from shopstream.plans.sizing import repartition_for_growth, estimate_num_tasks
from shopstream.plans.skew import LookupTable, SaltedJoin

# Send the functions below along with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Arrow batches of edges that a task holds at once.
_BATCHES_PER_CHUNK = 200
_EDGES_PER_TASK = 500_000

_STEPS_PER_PASS = 4
_BYTES_PER_SCORE = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each ``node`` that is linked to another one the id of one member of its ``component``.

    ``edges`` has the bigint columns ``a`` and ``b``. In each pass every task connects the edges
    that it happens to hold, and every node merges into the node with the least hash that any task
    has connected it to. That removes at least a constant share of the nodes, so even a long chain
    takes logarithmically many passes (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020).
    """
    merges: list[LookupTable] = []
    edges = _normalize_edges(edges)
    while count := edges.count():
        # The more edges a task holds, the further it gets in one pass.
        held = edges.coalesce(count // _EDGES_PER_TASK + 1)
        spent = edges
        leaders = LookupTable(_choose_representatives(held, seed=len(merges)), ["node"])
        for end in ("a", "b"):
            edges = leaders.join(edges.withColumnRenamed(end, "node"))
            edges = edges.withColumnsRenamed({"node": f"old_{end}", "leader": end})
        edges = _normalize_edges(edges)
        unstage(spent)
        merges.append(leaders)

    components = (merges.pop().rows if merges else edges).toDF("node", "component")
    for leaders in reversed(merges):
        above = LookupTable(components.withColumnRenamed("node", "leader"), ["leader"])
        components = above.join(leaders.rows, "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    links = edges.filter(col("a") != col("b"))
    ordered = links.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return stage(ordered.distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.select("a", "b", xxhash64(lit(seed), "a"), xxhash64(lit(seed), "b"))
    offers = hashed.toDF("a", "b", "a_hash", "b_hash").mapInArrow(
        _find_local_components, "node BIGINT, leader BIGINT, hash BIGINT"
    )
    return offers.groupBy("node").agg(min_by("leader", "hash").alias("leader"))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Offer each node of some edges the node with the least hash that these edges connect it to."""
    while held := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(held)
        ends = np.append(edges["a"], edges["b"])
        nodes, first, ends = np.unique(ends, return_index=True, return_inverse=True)
        hashes = np.append(edges["a_hash"], edges["b_hash"])[first]
        by_hash = np.argsort(hashes)
        nodes, hashes = nodes[by_hash], hashes[by_hash]
        a, b = np.argsort(by_hash)[ends].reshape(2, -1)

        # Hang each root under the least root next to it, then point every node at its new root.
        root = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
            a, b = root[a], root[b]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[root], "hash": hashes[root]}
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """The long-run ``score`` of each ``node`` under a random walk with restarts; scores sum to 1.

    ``edges`` has one row per ``source`` and ``target``, with the ``share`` of the source's walkers
    that take it. Walkers restart at any node with probability ``1 - damping``, and always at a dead
    end. Iterates until the scores' summed error is certain to be within ``tolerance``.

    Restarts favour no node, so the scores are proportional to the weights that solve
    ``weight = 1 + damping * inflow``. Steps thus need no global sum, and a pass is a single plan.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    edges = stage(edges.select("source", "target", "share"))
    session = with_fixed_partitions(edges.sparkSession, estimate_num_tasks(edges))
    nodes, links = _index_graph(
        session.read.schema(edges.schema).parquet(*edges.inputFiles())
    )
    size = nodes.count()
    if size == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    with_sources = _prepare_link_join(links, size)
    step = [
        expr(f"1 + {damping}D * sum(weight * share) AS weight"),
        expr("max(if(dead_end IS NOT NULL, weight, NULL)) AS before"),
        expr("max(dead_end) AS dead_end"),
    ]
    weights = nodes.withColumn("weight", lit(1.0))
    scale = 1.0
    error = float("inf")
    while error > tolerance:
        weights, spent = weights.withColumn("weight", scale * col("weight")), weights
        for _ in range(_STEPS_PER_PASS):
            flows = with_sources(weights.select("id", "weight"))
            weights = flows.groupBy(col("target").alias("id")).agg(*step)
        weights = stage(weights)
        unstage(spent)
        total, stranded, moved = weights.selectExpr(
            "sum(weight)", "sum(if(dead_end, weight, 0))", "sum(abs(weight - before))"
        ).first()
        # Each step moves at most ``damping`` times as much as the one before it.
        error = 2 * damping / (1 - damping) * moved / total
        # The total is what converges most slowly, so set it to where as many restart as leave.
        scale = size / ((1 - damping) * total + damping * stranded)
    return nodes.join(weights, "id").select(
        "node", (col("weight") / total).alias("score")
    )


def _index_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each ``node`` with a compact ``id``, and the links from an ``id`` to a ``target`` id.

    Every node also links to itself with no share. That keeps it in each step's result, and only
    this link says whether it is a ``dead_end``.
    """
    ends = stack(lit(2), "source", lit(False), "target", lit(True))
    nodes = edges.select(ends.alias("node", "dead_end")).groupBy("node")
    nodes = nodes.agg(every("dead_end").alias("dead_end"))
    nodes = stage(nodes.withColumn("id", monotonically_increasing_id()))
    ids = LookupTable(nodes.select("node", "id"), ["node"])
    for end in ("source", "target"):
        edges = ids.join(edges.withColumnRenamed(end, "node"))
        edges = edges.drop("node").withColumnRenamed("id", end)
    loops = nodes.selectExpr("id", "id AS target", "0D AS share", "dead_end")
    return nodes, loops.union(edges.selectExpr("source", "target", "share", "NULL"))


def _prepare_link_join(links: DataFrame, size: int) -> Callable[[DataFrame], DataFrame]:
    """Lay out the links of so many nodes once, for many joins to a value per source."""
    if size * _BYTES_PER_SCORE > get_setting(links.sparkSession, BROADCAST_BYTES):
        return SaltedJoin(stage(links), ["id"]).join
    # No node has more incoming links than there are nodes, so they can be summed without a shuffle.
    by_target = materialize(repartition_for_growth(links, "target"))
    return lambda values: by_target.join(broadcast(values), "id")
