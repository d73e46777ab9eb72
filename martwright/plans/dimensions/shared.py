"""Conformed date, product and store dimensions shared by all marts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    quarter,
    sequence,
    when,
    year,
)

from martwright.catalog import job
from martwright.functions.dates import (
    OPEN_END_DATE,
    YEAR,
    date_key,
    day_of,
    month_name,
    week_key,
    weekday_name,
)
from martwright.functions.text import UNKNOWN_LABEL
from martwright.operators.joins import fits_broadcast, lookup
from martwright.operators.keys import (
    UNKNOWN_KEY,
    find_missing_members,
    resolve_surrogate_key,
)
from martwright.operators.quality import QualityRule
from martwright.operators.star import star_join, union_all
from martwright.runtime import materialize, materialize_with_metrics, run_concurrently
from martwright.sizing import repartition_if_large
from martwright.sources.feeds import (
    PRODUCT_MASTER,
    STORE_MASTER,
    TILL_LINES,
    Feed,
    source_version,
)
from martwright.sources.literals import create_literal_df
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.dimensions import upsert_dimension

DIM_PRODUCT = TableSpec(
    name="dim_product",
    grain="one product",
    columns="product_key bigint NOT NULL, product_code string, product_name string, category string, brand string",
    key=("product_code",),
    surrogate_key="product_key",
)
DIM_STORE = TableSpec(
    name="dim_store",
    grain="one store",
    columns="store_key bigint NOT NULL, store_code string, store_name string, region string, state string",
    key=("store_code",),
    surrogate_key="store_key",
)
DIM_DATE = TableSpec(
    name="dim_date",
    grain="one calendar day",
    columns="""date_key int NOT NULL, full_date date NOT NULL, day_of_week string NOT NULL,
        month_name string NOT NULL, quarter int NOT NULL, year int NOT NULL, week_key int NOT NULL""",
    key=("date_key",),
)

CODE_COLUMNS = ("product_code", "store_code")
UNKNOWN_PRODUCT = QualityRule("unknown_product", "product_key IS NULL")
UNKNOWN_STORE = QualityRule("unknown_store", "store_key IS NULL")
UNKNOWN_CODE_RULES = (UNKNOWN_PRODUCT, UNKNOWN_STORE)


@dataclass(frozen=True)
class FeedProfile:
    """Summary of a feed that load steps need before shuffling its rows.

    Attributes:
        rows: Every ``product_code`` in the feed with its first and last date, using the feed's column names.
        size: The feed's row count, or the feed itself if it has not been counted.
    """

    rows: DataFrame
    size: DataFrame | int


@job
def product_dimension_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the product master into ``dim_product`` and return its products with their surrogate keys.

    Attributes are stored unmodified. The load is idempotent.
    """
    return load_products(Warehouse(spark, warehouse_dir), source_dir).filter(
        col("product_key") != UNKNOWN_KEY
    )


@job
def date_dimension_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extend ``dim_date`` to cover every day from the first to the last year with sales, and return its dates."""
    dates = load_dates(
        Warehouse(spark, warehouse_dir),
        TILL_LINES.read(spark, source_dir).select("sold_at"),
    )
    return dates.filter(col("date_key") != UNKNOWN_KEY)


def build_date_dimension(*date_dfs: DataFrame) -> DataFrame:
    """Build :data:`DIM_DATE` rows for the full years spanned by single-column date or timestamp DataFrames."""
    years = union_all(
        df.select(YEAR.number(day_of(df.columns[0])).alias("year")) for df in date_dfs
    )
    span = years.agg(sequence(F.min("year"), F.max("year")).alias("years")).select(
        explode("years").alias("year")
    )
    days = span.select(
        explode(sequence(YEAR.first_day("year"), YEAR.last_day("year"))).alias(
            "full_date"
        )
    )
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        weekday_name("full_date").alias("day_of_week"),
        month_name("full_date").alias("month_name"),
        quarter("full_date").alias("quarter"),
        year("full_date").alias("year"),
        week_key("full_date").alias("week_key"),
    )


def with_unknown_date(dates: DataFrame) -> DataFrame:
    """Append the unknown member, used for missing or pending dates, to the output of :func:`build_date_dimension`."""
    member = {
        "date_key": UNKNOWN_KEY,
        "full_date": OPEN_END_DATE,
        "quarter": 0,
        "year": 0,
        "week_key": UNKNOWN_KEY,
    }
    labels = {"day_of_week": UNKNOWN_LABEL, "month_name": UNKNOWN_LABEL}
    return dates.unionByName(
        create_literal_df(dates.sparkSession, [{**member, **labels}], DIM_DATE.schema)
    )


def load_dates(
    warehouse: Warehouse, *date_dfs: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Append missing dates from :func:`build_date_dimension` to the stored date dimension and return it."""
    date_table = warehouse.table(DIM_DATE)
    date_table.append_new(with_unknown_date(build_date_dimension(*date_dfs)), load_id)
    return date_table.read()


def load_products(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Upsert the product master into the product dimension and return the dimension."""
    return _load_master(warehouse, source_dir, DIM_PRODUCT, PRODUCT_MASTER)


def load_stores(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Upsert the store master into the store dimension and return the dimension."""
    return _load_master(warehouse, source_dir, DIM_STORE, STORE_MASTER)


def load_products_and_stores(warehouse: Warehouse, source_dir: str) -> list[DataFrame]:
    """Run :func:`load_products` and :func:`load_stores` concurrently."""
    return run_concurrently(
        warehouse.spark,
        lambda: load_products(warehouse, source_dir),
        lambda: load_stores(warehouse, source_dir),
    )


def load_active_members(warehouse: Warehouse, source_dir: str) -> list[DataFrame]:
    """Like :func:`load_products_and_stores`, but return only the members currently in the master feeds.

    Inactive members stay stored for the facts that reference them, and keep their surrogate keys if they reappear.
    """
    load_products_and_stores(warehouse, source_dir)

    def read_active_members(spec: TableSpec, master: Feed) -> DataFrame:
        table = warehouse.table(spec)
        if table.version() == 1:
            return table.read().filter(col(spec.surrogate_key) != UNKNOWN_KEY)
        return table.read().join(
            master.read(warehouse.spark, source_dir), list(spec.key), "semi"
        )

    return [
        read_active_members(DIM_PRODUCT, PRODUCT_MASTER),
        read_active_members(DIM_STORE, STORE_MASTER),
    ]


def with_product_key(
    df: DataFrame, products: DataFrame, on_missing: str = "null"
) -> DataFrame:
    """Add ``product_key`` by looking up ``product_code``."""
    return resolve_surrogate_key(
        df, products, ["product_code"], "product_key", on_missing
    )


def with_surrogate_keys(
    df: DataFrame, products: DataFrame, stores: DataFrame, on_missing: str = "null"
) -> DataFrame:
    """Add ``product_key`` and ``store_key`` by looking up ``product_code`` and ``store_code``."""
    return resolve_surrogate_key(
        with_product_key(df, products, on_missing),
        stores,
        ["store_code"],
        "store_key",
        on_missing,
    )


def profile_feed(df: DataFrame, date_col: str, products: DataFrame) -> FeedProfile:
    """Profile a feed in a single scan for the date dimension, unknown code detection and shuffle sizing.

    If the product keys can be broadcast, no separate detection is needed and the profile just wraps the feed.
    """
    if fits_broadcast(products.select("product_code", "product_key")):
        return FeedProfile(df, df)
    agg_exprs = [
        F.min(date_col).alias("first"),
        F.max(date_col).alias("last"),
        count("*").alias("row_count"),
    ]
    stats, metrics = materialize_with_metrics(
        df.groupBy("product_code").agg(*agg_exprs), size=F.sum("row_count")
    )
    return FeedProfile(
        stats.unpivot("product_code", ["first", "last"], "end", date_col),
        metrics["size"] or 0,
    )


def resolve_aggregate_keys(
    agg_df: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    summed: DataFrame | int | None = None,
) -> DataFrame:
    """Replace codes with surrogate keys in a product/store/period aggregate, dropping rows with unknown codes.

    Each product has at most one row per store and period, so the join needs no salting.
    If it needs a shuffle, ``summed`` (the pre-aggregation rows or their count) determines the partition count.
    """
    product_keys = products.select("product_code", "product_key")
    if summed is not None and not fits_broadcast(product_keys):
        agg_df = repartition_if_large(agg_df, ["product_code"], summed)
    joined = agg_df.join(product_keys, "product_code")
    return lookup(
        joined, stores.select("store_code", "store_key"), ["store_code"], "inner"
    ).drop(*CODE_COLUMNS)


def prepare_code_validation(
    df: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    profile: FeedProfile | None = None,
) -> DataFrame:
    """Add the key columns checked by :data:`UNKNOWN_CODE_RULES`, without shuffling ``df`` for the product join.

    With a large product dimension, only distinct codes are checked and the unknown ones are joined back, so
    the keys only indicate whether a code is known. Passing a ``profile`` avoids scanning ``df`` for its codes.
    """
    if fits_broadcast(products.select("product_code", "product_key")):
        return with_surrogate_keys(df, products, stores)
    return resolve_surrogate_key(
        prepare_product_validation(df, products, profile),
        stores,
        ["store_code"],
        "store_key",
        "null",
    )


def prepare_product_validation(
    df: DataFrame, products: DataFrame, profile: FeedProfile | None = None
) -> DataFrame:
    """Like :func:`prepare_code_validation`, but only for the :data:`UNKNOWN_PRODUCT` rule."""
    if fits_broadcast(products.select("product_code", "product_key")):
        return with_product_key(df, products)
    missing = find_missing_members(
        profile.rows if profile else df, products, ["product_code"]
    )
    unknown_codes = materialize(missing.withColumn("_unknown", lit(True)))
    placeholder_key = when(isnotnull("product_code") & isnull("_unknown"), 0)
    return (
        lookup(df, unknown_codes, ["product_code"])
        .withColumn("product_key", placeholder_key)
        .drop("_unknown")
    )


def with_natural_keys(
    facts: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add ``product_code`` and ``store_code`` by looking up the fact's surrogate keys."""
    return star_join(
        facts, {"store_key": stores, "product_key": products}, CODE_COLUMNS
    )


def join_store_master(df: DataFrame, source_dir: str, *attributes: str) -> DataFrame:
    """Inner join ``df`` to the store master, adding the given attributes."""
    stores = STORE_MASTER.read(df.sparkSession, source_dir).select(
        "store_code", *attributes
    )
    return lookup(df, stores, ["store_code"], "inner")


def join_product_master(
    df: DataFrame, source_dir: str, *attributes: str, copy_key: str | None = None
) -> DataFrame:
    """Inner join ``df`` to the product master, adding the given attributes. Deduplicate on ``copy_key`` if set."""
    products = PRODUCT_MASTER.read(df.sparkSession, source_dir).select(
        "product_code", *attributes
    )
    return lookup(df, products, ["product_code"], "inner", copy_key=copy_key)


def _load_master(
    warehouse: Warehouse, source_dir: str, spec: TableSpec, master: Feed
) -> DataFrame:
    spark = warehouse.spark
    version = source_version(spark, source_dir, master)
    return upsert_dimension(
        warehouse.table(spec), master.read(spark, source_dir), version
    )
