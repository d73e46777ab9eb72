"""Product extracts from other source systems: upserts, snapshot diffs, and conformed and hot-swappable dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    size,
    struct,
    when,
)

from martwright.catalog import job
from martwright.functions.money import sum_money
from martwright.functions.text import normalize_code, null_if_blank
from martwright.operators.conform import (
    surviving_value,
    join_dimension_variants,
    has_conflicting_values,
)
from martwright.operators.joins import lookup
from martwright.operators.merge import latest_per_key, snapshot_diff
from martwright.operators.quality import (
    QualityRule,
    get_accepted_rows,
    get_rejected_rows,
    repeated_keys,
    require_none,
)
from martwright.operators.star import union_all
from martwright.plans.sales.lines import revenue_by_product
from martwright.runtime import materialize, run_concurrently
from martwright.sources.batches import split_by_arrival_period
from martwright.sources.feeds import PRODUCT_EXTRACTS, PRODUCT_MASTER, source_version
from martwright.warehouse import TableSpec, Warehouse, quarantine_spec
from martwright.warehouse.dimensions import upsert_changed_rows

ATTRIBUTES = ("product_name", "category", "brand")
MASTER_SYSTEM = "master"
# Product source systems, highest priority first.
SOURCE_SYSTEMS = (MASTER_SYSTEM, "depot", "web")
HAS_CODE = QualityRule("missing_code", "product_code IS NULL")

_PRODUCT_DDL = (
    "product_code string NOT NULL, product_name string, category string, brand string"
)
PRODUCT_CATALOGUE = TableSpec(
    "product_catalogue", "one product", _PRODUCT_DDL, key=("product_code",)
)
CATALOGUE_QUARANTINE = quarantine_spec(
    "product_catalogue_quarantine", PRODUCT_EXTRACTS, ["record_id"]
)
PRODUCT_CHANGES = TableSpec(
    name="product_changes",
    grain="one product that differs between two consecutive extracts of one system",
    columns="""source_system string NOT NULL, extract_date date NOT NULL, product_code string NOT NULL,
        change_type string NOT NULL, old_product_name string, new_product_name string,
        old_category string, new_category string, old_brand string, new_brand string""",
    key=("source_system", "extract_date", "product_code"),
)
DIM_PRODUCT_CONFORMED = TableSpec(
    name="dim_product_conformed",
    grain="one product, across all systems",
    columns=f"{_PRODUCT_DDL}, source_count int NOT NULL, name_conflict boolean NOT NULL",
    key=("product_code",),
)
PRODUCT_CODE_MAP = TableSpec(
    name="product_code_map",
    grain="one spelling of a product code in one system",
    columns="source_system string NOT NULL, source_code string NOT NULL, product_code string NOT NULL",
    key=("source_system", "source_code"),
)
VARIANT_GAPS = TableSpec(
    name="product_variant_gaps",
    grain="one sold product that a variant of the dimension lacks",
    columns="variant string NOT NULL, product_code string NOT NULL",
    key=("variant", "product_code"),
)


@job
def product_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    system: str = "depot",
) -> DataFrame:
    """Seed the catalogue from the master, upsert each ``system`` extract in order, and return each product's outcome.

    Each extract is deduplicated to the latest record per product code. Products are never deleted.
    A restart skips extracts that are already merged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    catalogue = warehouse.table(PRODUCT_CATALOGUE)
    master = PRODUCT_MASTER.read(spark, source_dir)
    extracts = PRODUCT_EXTRACTS.read(spark, source_dir).filter(
        col("source_system") == system
    )
    version = f"{system}:{source_version(spark, source_dir, PRODUCT_MASTER, PRODUCT_EXTRACTS)}"
    batches, *_ = run_concurrently(
        spark,
        lambda: split_by_arrival_period(
            get_accepted_rows(extracts, [HAS_CODE]), "extract_date", "record_id"
        ),
        lambda: catalogue.replace(master, version),
        lambda: warehouse.table(CATALOGUE_QUARANTINE).replace(
            get_rejected_rows(extracts, [HAS_CODE]), version
        ),
    )
    for batch in batches:
        upsert_changed_rows(
            catalogue, _get_latest_records(batch.rows, "product_code"), batch.load_id
        )

    master_attributes = master.select(
        "product_code", struct(*ATTRIBUTES).alias("listed")
    )
    outcome = (
        when(isnull("listed"), "inserted")
        .when(col("listed") == struct(*ATTRIBUTES), "unchanged")
        .otherwise("updated")
    )
    return (
        catalogue.read()
        .join(master_attributes, "product_code", "left")
        .withColumn("outcome", outcome)
        .drop("listed")
    )


@job
def product_snapshot_diff(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the inserts, updates and deletes between consecutive full extracts of each system."""
    extracts = PRODUCT_EXTRACTS.read(spark, source_dir)
    extract_key = ["source_system", "extract_date"]
    extract_window = Window.partitionBy("source_system").orderBy("extract_date")
    adjacent_dates = {
        "previous": lag("extract_date").over(extract_window),
        "next": lead("extract_date").over(extract_window),
    }
    extract_sequence = materialize(
        extracts.select(*extract_key).distinct().withColumns(adjacent_dates)
    )

    records = lookup(
        _get_latest_records(extracts, *PRODUCT_CHANGES.key),
        extract_sequence,
        extract_key,
    )
    # Shift each extract to the next extract's date so a single join compares all consecutive snapshots.
    old_snapshots = records.filter(isnotnull("next")).withColumn(
        "extract_date", col("next")
    )
    new_snapshots = records.filter(isnotnull("previous"))
    changes = Warehouse(spark, warehouse_dir).table(PRODUCT_CHANGES)
    changes.replace(
        snapshot_diff(old_snapshots, new_snapshots, PRODUCT_CHANGES.key, ATTRIBUTES)
    )
    return changes.read()


@job
def conformed_product_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the conformed product dimension and the source-to-conformed code mapping, and return the dimension.

    Each attribute comes from the highest-priority system in :data:`SOURCE_SYSTEMS` that has a value for it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    records = (
        _read_current_records(spark, source_dir)
        .select(
            "source_system",
            "record_id",
            array_position(lit(list(SOURCE_SYSTEMS)), col("source_system")).alias(
                "priority"
            ),
            col("product_code").alias("source_code"),
            normalize_code("product_code").alias("product_code"),
            *[null_if_blank(name).alias(name) for name in ATTRIBUTES],
        )
        .filter(col("product_code") != "")
    )
    precedence = ["priority", bitwise_not("record_id"), "source_code"]
    products = records.groupBy("product_code").agg(
        *[surviving_value(name, precedence).alias(name) for name in ATTRIBUTES],
        size(collect_set("priority")).alias("source_count"),
        has_conflicting_values("product_name").alias("name_conflict"),
    )
    dimension = warehouse.table(DIM_PRODUCT_CONFORMED)
    run_concurrently(
        spark,
        lambda: dimension.replace(products),
        lambda: warehouse.table(PRODUCT_CODE_MAP).replace(
            records.select(PRODUCT_CODE_MAP.names).distinct()
        ),
    )
    return dimension.read()


@job
def hot_swap_product_view(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the same sales by each source system's product categories; totals match across all variants.

    Products missing from a variant are reported as not listed and written to :data:`VARIANT_GAPS`.
    """
    master = PRODUCT_MASTER.read(spark, source_dir)
    records = _read_current_records(spark, source_dir)
    extract_records = _get_latest_records(
        records.filter(col("source_system") != MASTER_SYSTEM),
        "source_system",
        "product_code",
    )
    all_variants = union_all(
        [records.filter(col("source_system") == MASTER_SYSTEM), extract_records]
    )
    sales, variants = run_concurrently(
        spark,
        lambda: materialize(
            revenue_by_product(spark, source_dir).join(master, "product_code", "semi")
        ),
        lambda: materialize(
            all_variants.select(
                col("source_system").alias("variant"), "product_code", "category"
            )
        ),
    )
    sales_by_variant = join_dimension_variants(
        sales, variants, "product_code", SOURCE_SYSTEMS
    )
    run_concurrently(
        spark,
        lambda: require_none(
            repeated_keys(variants, VARIANT_GAPS.key), "product variants repeat keys"
        ),
        lambda: Warehouse(spark, warehouse_dir)
        .table(VARIANT_GAPS)
        .replace(sales_by_variant.filter(~col("is_listed"))),
    )
    return sales_by_variant.groupBy("variant", "is_listed", "category").agg(
        count("*").alias("product_count"), sum_money("revenue").alias("revenue")
    )


def _get_latest_records(extracts: DataFrame, *key: str) -> DataFrame:
    """Return the latest record per key, excluding records with a null product code."""
    return latest_per_key(
        get_accepted_rows(extracts, [HAS_CODE]).select(*key, "record_id", *ATTRIBUTES),
        key,
        "record_id",
    )


def _read_current_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the product master with the latest extract of every other system in :data:`SOURCE_SYSTEMS`."""
    extracts = PRODUCT_EXTRACTS.read(spark, source_dir)
    master = PRODUCT_MASTER.read(spark, source_dir)
    snapshots = [
        master.select(
            lit(MASTER_SYSTEM).alias("source_system"), "product_code", *ATTRIBUTES
        )
    ]
    for system in SOURCE_SYSTEMS[1:]:
        system_extracts = extracts.filter(col("source_system") == system)
        snapshots.append(
            system_extracts.filter(
                col("extract_date")
                == system_extracts.agg(F.max("extract_date")).scalar()
            )
        )
    return union_all(snapshots)
