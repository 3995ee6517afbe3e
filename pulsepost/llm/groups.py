"""Connected groups of a graph given as links, by union-find within partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.llm.tables import stored

#: Links in a partition, on average: some 20 MB.
LINKS = 1 << 20


def local_groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the links (a[i], b[i]) and the smallest node each is connected with."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    parent = np.arange(len(nodes))
    while len(x):
        low = np.minimum(parent[x], parent[y])
        np.minimum.at(parent, parent[x], low)
        np.minimum.at(parent, parent[y], low)
        while not np.array_equal(parent, up := parent[parent]):
            parent = up
        open_links = parent[x] != parent[y]
        x, y = x[open_links], y[open_links]
    return nodes, nodes[parent]


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(x.column(0).to_numpy(), x.column(1).to_numpy()) for x in batches if x.num_rows]
    if parts:
        node, root = local_groups(*(np.concatenate(side) for side in zip(*parts)))
        yield pa.record_batch({"node": node, "root": root})


def connected(links: DataFrame) -> DataFrame:
    """Group the nodes of ``links``, whose two columns hold integer ids.

    Returns ``node`` and ``least``, the smallest node it is connected with,
    for each node that has a link. Each pass joins up the links within every
    partition; what is left are links between the roots that partitions chose,
    far fewer, which the next pass takes. Once LINKS or fewer are left, one
    partition holds them all and settles the rest. No pass depends on how many
    links one node has.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    passes: list[DataFrame] = []
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "links")
    while True:
        # Neighbouring ids are often linked, so ranges of them join up most.
        dealt = links.repartitionByRange(max(1, -(-links.count() // LINKS)), "a", "b")
        forest = stored(dealt.mapInArrow(_forest, "node long, root long"), "forest")
        least = forest.groupBy("node").agg(F.min("root").alias("least"))
        passes.append(least)
        links = stored(forest.join(least, "node").where("root != least").select(F.col("root").alias("a"), F.col("least").alias("b")).distinct(), "roots")
        if links.isEmpty():
            break
    found = passes.pop()
    while passes:
        up = found.select(F.col("node").alias("least"), F.col("least").alias("top"))
        found = passes.pop().join(up, "least", "left").select("node", F.coalesce("top", "least").alias("least"))
    return stored(found, "groups")
