"""Connected components by iterative local contraction.

Edges are sorted so that neighbouring edges share a batch. Each batch computes its local components,
nodes are relabelled with the minimum node ID they are known to reach, and edges whose endpoints
still differ go into the next iteration. Each iteration shrinks a path by a factor of the batch size,
whereas label propagation would advance one hop at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortree.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` to its `component`, identified by the component's minimum node ID.

    `edges` has the 64-bit node IDs `a` and `b`, and `place`, any sort key with similar values for
    nearby edges. `place` only reduces the number of iterations; it does not affect the result.
    """
    mappings = []
    edges = stage(edges.select("place", "a", "b"))
    while not (mappings and edges.isEmpty()):
        local = (
            edges.orderBy("place", "a", "b")
            .select("a", "b")
            .mapInArrow(_label_local_components, "node long, lowest long")
        )
        mapping = stage(local.groupBy("node").agg(F.min("lowest").alias("component")))
        mappings.append(mapping)
        for side in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(side, "renamed"), side)
                .drop(side)
                .withColumnRenamed("renamed", side)
            )
        endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
        edges = stage(
            edges.filter("a != b")
            .groupBy(*endpoints)
            .agg(F.min("place").alias("place"))
        )

    components = mappings.pop()
    for prev_mapping in reversed(mappings):
        composed = prev_mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = stage(
            composed.select("node", F.coalesce("final", "component").alias("component"))
        )
    return components


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, (a, b) = np.unique(
            [batch["a"].to_numpy(), batch["b"].to_numpy()], return_inverse=True
        )
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "lowest": nodes[root]})
