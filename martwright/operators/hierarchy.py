"""Ragged hierarchies of any depth, given as a ``node`` and ``parent`` adjacency list with a null parent for roots.

All operators traverse by pointer doubling: in each iteration, a node's ancestor pointer is replaced
by that ancestor's own pointer. A chain of a million levels takes twenty joins, and the traversal
terminates even if there are cycles.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    lpad,
    posexplode,
    reverse,
    size,
    struct,
    transform,
    when,
)

from martwright.operators.joins import lookup
from martwright.operators.star import union_all
from martwright.runtime import materialize_with_metrics

ROOTED = "rooted"
ORPHANED = "orphaned"
ON_LOOP = "on_loop"
BELOW_LOOP = "below_loop"
PATH_ID_WIDTH = 20


@dataclass(frozen=True)
class _TraversalResult:
    """The final state of an ancestor traversal.

    ``nodes`` has ``node``, ``fate`` (its status, null on or below a cycle), ``ahead`` (the last
    ancestor reached, or the missing parent) and ``trail`` (the value accumulated along the path).
    ``strides[k]`` maps each ``node`` to ``ahead``, its ancestor exactly ``2 ** k`` levels up, if any.
    """

    nodes: DataFrame
    strides: list[DataFrame]


def build_ancestry(edges_df: DataFrame) -> DataFrame:
    """Return every ``node`` with ``is_rooted``, ``is_leaf`` and, if rooted, the ``chain`` from itself to its root."""
    nodes_df = _traverse_ancestors(edges_df, array("node"), concat).nodes
    is_rooted = col("fate").eqNullSafe(ROOTED)
    chains_df = nodes_df.select(
        "node",
        is_rooted.alias("is_rooted"),
        when(is_rooted, col("trail")).alias("chain"),
    )
    return _with_leaf_flag(chains_df, edges_df)


def build_closure_table(chains_df: DataFrame) -> DataFrame:
    """Explode :func:`build_ancestry` rows into ``ancestor``, ``descendant``, ``depth``, ``is_root`` and ``is_leaf``."""
    rooted_df = chains_df.filter("is_rooted").withColumn("_top", size("chain") - 1)
    pairs_df = rooted_df.select(
        "node", "is_leaf", "_top", posexplode("chain").alias("depth", "ancestor")
    )
    is_root = col("depth") == col("_top")
    return pairs_df.select(
        "ancestor",
        col("node").alias("descendant"),
        "depth",
        is_root.alias("is_root"),
        "is_leaf",
    )


def build_pathstrings(chains_df: DataFrame) -> DataFrame:
    """Return each rooted ``node`` from :func:`build_ancestry` with its ``root``, ``depth``, ``path`` and ``is_leaf``.

    IDs are zero-padded to a fixed width, so a prefix match on a path selects exactly that node's subtree.
    """
    segments = transform(
        reverse("chain"), lambda node: lpad(node.cast("string"), PATH_ID_WIDTH, "0")
    )
    return chains_df.filter("is_rooted").select(
        "node",
        element_at("chain", -1).alias("root"),
        (size("chain") - 1).alias("depth"),
        array_join(segments, "/").alias("path"),
        "is_leaf",
    )


def flatten_hierarchy(edges_df: DataFrame, num_levels: int) -> DataFrame:
    """Return each rooted ``node`` with its ``depth`` and ancestors ``level_1`` (the root) to ``level_<num_levels>``.

    Levels deeper than a node are filled with the node itself, so grouping by any level covers all nodes.
    Only the top ``num_levels`` nodes of each path are retained, so row size is bounded at any depth.
    """

    def build_path(length: Column, top_nodes: Column) -> Column:
        return struct(
            length.alias("length"), F.slice(top_nodes, 1, num_levels).alias("highest")
        )

    def merge_paths(lower: Column, upper: Column) -> Column:
        return build_path(
            lower["length"] + upper["length"],
            concat(upper["highest"], lower["highest"]),
        )

    rooted_df = _traverse_ancestors(
        edges_df, build_path(lit(1), array("node")), merge_paths
    ).nodes.filter(col("fate") == ROOTED)
    level_cols = [
        coalesce(get("trail.highest", i), "node").alias(f"level_{i + 1}")
        for i in range(num_levels)
    ]
    return rooted_df.select(
        "node", (col("trail.length") - 1).alias("depth"), *level_cols
    )


def aggregate_subtrees(edges_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each rooted ``node``'s subtree, with ``node_count``, ``leaf_count`` and ``levels_below``.

    After iteration ``k``, a node's totals cover ``2 ** (k + 1)`` levels starting at its own: its previous
    totals plus those of the descendants ``2 ** k`` levels below. This avoids building the transitive
    closure, which is quadratic for a deep chain, and a root's many children are combined map-side.
    """
    traversal = _traverse_ancestors(edges_df, col("node"), lambda acc, _: acc)
    rooted_df = edges_df.join(
        traversal.nodes.filter(col("fate") == ROOTED), "node", "semi"
    )
    totals_df = _with_leaf_flag(rooted_df, edges_df).select(
        "node",
        lit(1).cast("long").alias("node_count"),
        col("is_leaf").cast("long").alias("leaf_count"),
        lit(0).alias("levels_below"),
        *measures,
    )
    sums = [F.sum(name).alias(name) for name in ("node_count", "leaf_count", *measures)]
    for k, jump_df in enumerate(traversal.strides):
        targets = posexplode(array("node", "ahead")).alias("_strides_up", "_receiver")
        propagated_df = (
            totals_df.join(jump_df, "node", "left")
            .select("*", targets)
            .filter(isnotnull("_receiver"))
        )
        height = F.max(col("levels_below") + col("_strides_up") * 2**k).alias(
            "levels_below"
        )
        totals_df = propagated_df.groupBy(col("_receiver").alias("node")).agg(
            height, *sums
        )
    return totals_df


def find_unrooted_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` that has no path to a root, with its ``problem`` and ``cause``.

    The cause is the missing parent for an orphan, or otherwise the smallest node in the cycle.
    """
    nodes_df = _traverse_ancestors(
        edges_df, col("node"), least, around_loops=True
    ).nodes
    orphans_df = nodes_df.filter(col("fate") == ORPHANED).select(
        "node", lit(ORPHANED).alias("problem"), col("ahead").alias("cause")
    )
    # Every unresolved node now points into its cycle, and every cycle node is the target of some pointer.
    unresolved_df = nodes_df.filter(isnull("fate"))
    targets_df = unresolved_df.select(col("ahead").alias("node")).distinct()
    on_cycle_df = unresolved_df.join(targets_df, "node").select(
        "node", lit(ON_LOOP).alias("problem"), col("trail").alias("cause")
    )
    causes_df = on_cycle_df.select(col("node").alias("ahead"), "cause")
    below_cycle_df = lookup(
        unresolved_df.join(targets_df, "node", "anti"), causes_df, ["ahead"]
    )
    return union_all(
        [
            orphans_df,
            on_cycle_df,
            below_cycle_df.select("node", lit(BELOW_LOOP).alias("problem"), "cause"),
        ]
    )


def _traverse_ancestors(
    edges_df: DataFrame,
    initial: Column,
    merge: Callable[[Column, Column], Column],
    around_loops: bool = False,
) -> _TraversalResult:
    """Traverse upward from all nodes at once, combining the visited nodes' ``initial`` values with ``merge``.

    Each iteration materializes only the nodes that were still active. If an iteration resolves none,
    the rest are on or below cycles. With ``around_loops``, traversal then continues until the jump
    distance is at least the active node count, so that each has reached and fully traversed its cycle.
    """
    nodes_df = edges_df.select(
        "node",
        col("parent").alias("ahead"),
        when(isnull("parent"), ROOTED).alias("fate"),
        initial.alias("trail"),
    )
    resolved_dfs: list[DataFrame] = []
    jump_dfs: list[DataFrame] = []
    previous_active_count = None
    while True:
        active_df = nodes_df.filter(isnull("fate"))
        jump_dfs.append(active_df.select("node", "ahead"))
        advanced_df = _jump_pointers(
            active_df, union_all([*resolved_dfs, nodes_df]), merge
        )
        resolved_dfs.append(nodes_df.filter(isnotnull("fate")))
        nodes_df, metrics = materialize_with_metrics(
            advanced_df, climbing=count_if(isnull("fate"))
        )
        has_converged = metrics["climbing"] in (0, previous_active_count)
        if has_converged and (
            not around_loops or 2 ** len(jump_dfs) >= metrics["climbing"]
        ):
            return _TraversalResult(union_all([*resolved_dfs, nodes_df]), jump_dfs)
        previous_active_count = metrics["climbing"]


def _jump_pointers(
    active_df: DataFrame, nodes_df: DataFrame, merge: Callable[[Column, Column], Column]
) -> DataFrame:
    ancestors_df = nodes_df.select(
        struct("ahead", "fate", "trail").alias("_above"), col("node").alias("ahead")
    )
    ancestor = col("_above")
    return lookup(active_df, ancestors_df, ["ahead"]).select(
        "node",
        when(ancestor.isNull(), col("ahead"))
        .otherwise(ancestor["ahead"])
        .alias("ahead"),
        when(ancestor.isNull(), ORPHANED).otherwise(ancestor["fate"]).alias("fate"),
        when(ancestor.isNull(), col("trail"))
        .otherwise(merge(col("trail"), ancestor["trail"]))
        .alias("trail"),
    )


def _with_leaf_flag(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    parents_df = (
        edges_df.select(col("parent").alias("node"))
        .distinct()
        .withColumn("_is_parent", lit(True))
    )
    return (
        df.join(parents_df, "node", "left")
        .withColumn("is_leaf", isnull("_is_parent"))
        .drop("_is_parent")
    )
