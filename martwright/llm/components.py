"""Connected components using per-partition edge contraction and pointer jumping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
)

from martwright.llm.frames import Counted, store_with_metrics

_STAR_COLUMNS = "node long, root long, at_home boolean, moved boolean"


def connected_components(edge_list: DataFrame) -> Counted:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no output row of their own. Edges are contracted before the shuffle and partitioned by
    their larger endpoint, which avoids skew from high-degree nodes and the roots of large components.
    The number of iterations is logarithmic in the length of the longest chain.
    """
    pairs = edge_list.toDF("a", "b")
    edges = pairs.select(
        greatest("a", "b").alias("node"),
        least("a", "b").alias("root"),
        lit(True).alias("moved"),
    )
    edges = edges.mapInArrow(_contract_edges, _STAR_COLUMNS)
    while True:
        contracted = edges.repartition("node").mapInArrow(
            _contract_edges, _STAR_COLUMNS
        )
        star_edges, metrics = store_with_metrics(
            contracted, edges=count("*"), moved=count_if("moved")
        )
        if not metrics["moved"]:
            return Counted(star_edges.select("node", "root"), metrics["edges"])
        parents = star_edges.filter("at_home").select(
            col("node").alias("root"), col("root").alias("further")
        )
        with_grandparents = Counted(parents, metrics["edges"]).attach_to(
            star_edges, ["root"]
        )
        has_moved = isnotnull("further") | ~col("at_home")
        edges = with_grandparents.select(
            "node", coalesce("further", "root").alias("root"), has_moved.alias("moved")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one star graph per local connected component.

    ``at_home`` is true if the node is the larger endpoint of an input edge in this partition. ``moved``
    is true unless the node has exactly one such edge and it is unchanged from the previous iteration.
    """
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    out_degree = np.bincount(endpoints[0], minlength=len(nodes))
    moved = out_degree != 1
    moved[
        endpoints[0][edges["moved"].to_numpy() | (root[endpoints[0]] != endpoints[1])]
    ] = True
    star_edges = pa.table(
        {"node": nodes, "root": nodes[root], "at_home": out_degree > 0, "moved": moved}
    )
    yield from star_edges.filter(nodes != nodes[root]).to_batches(100_000)
