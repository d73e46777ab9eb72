"""The organisation hierarchy: a ragged forest of arbitrary depth that may contain cycles and missing parents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from martwright.catalog import job
from martwright.operators import hierarchy
from martwright.operators.quality import QualityRule, get_rejected_rows
from martwright.runtime import run_concurrently
from martwright.sources.feeds import ORG_UNITS
from martwright.warehouse import TableSpec, Warehouse, quarantine_spec

BRIDGE_ORG = TableSpec(
    name="bridge_org_unit",
    grain="one unit and one of its ancestors, itself included",
    columns="""ancestor_id bigint NOT NULL, descendant_id bigint NOT NULL, depth int NOT NULL,
        is_root boolean NOT NULL, is_leaf boolean NOT NULL""",
    key=("ancestor_id", "descendant_id"),
)
ORG_QUARANTINE = quarantine_spec("bridge_org_unit_quarantine", ORG_UNITS, ["unit_id"])
REACHES_ROOT = QualityRule("reaches_no_root", "NOT is_rooted")


@job
def org_closure_bridge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the ancestor-descendant bridge table, used to aggregate any subtree with a single join.

    Units with no path to a root are quarantined; :func:`org_hierarchy_check` reports the cause.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ancestry = hierarchy.build_ancestry(_read_edges(spark, source_dir))
    closure = hierarchy.build_closure_table(ancestry).withColumnsRenamed(
        {"ancestor": "ancestor_id", "descendant": "descendant_id"}
    )
    units = ORG_UNITS.read(spark, source_dir).join(
        ancestry.withColumnRenamed("node", "unit_id"), "unit_id"
    )
    bridge = warehouse.table(BRIDGE_ORG)
    run_concurrently(
        spark,
        lambda: bridge.replace(closure),
        lambda: warehouse.table(ORG_QUARANTINE).replace(
            get_rejected_rows(units, [REACHES_ROOT])
        ),
    )
    return bridge.read()


@job
def org_pathstrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a materialized path for each rooted unit, so that ``path LIKE '<unit's path>%'`` selects its subtree."""
    paths = hierarchy.build_pathstrings(
        hierarchy.build_ancestry(_read_edges(spark, source_dir))
    )
    return paths.withColumnsRenamed({"node": "unit_id", "root": "root_id"})


@job
def org_fixed_levels(
    spark: SparkSession, source_dir: str, levels: int = 4
) -> DataFrame:
    """Flatten the top ``levels`` of the hierarchy into columns, for reporting tools that cannot use a bridge table.

    Grouping by any level column counts each rooted unit exactly once.
    """
    return hierarchy.flatten_hierarchy(
        _read_edges(spark, source_dir), levels
    ).withColumnRenamed("node", "unit_id")


@job
def org_cost_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total cost, size and depth of each rooted unit's subtree."""
    return hierarchy.aggregate_subtrees(
        _read_edges(spark, source_dir), ["own_cost"]
    ).select(
        col("node").alias("unit_id"),
        col("node_count").alias("unit_count"),
        "leaf_count",
        "levels_below",
        coalesce("own_cost", lit(0)).cast("decimal(22,2)").alias("total_cost"),
    )


@job
def org_hierarchy_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the units that have no path to a root due to a cycle or missing parent, with the ID that causes it."""
    return hierarchy.find_unrooted_nodes(
        _read_edges(spark, source_dir)
    ).withColumnsRenamed({"node": "unit_id", "cause": "cause_id"})


def _read_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return ORG_UNITS.read(spark, source_dir).withColumnsRenamed(
        {"unit_id": "node", "parent_id": "parent"}
    )
