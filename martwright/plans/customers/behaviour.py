"""Customer dimension attributes derived from purchase behaviour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    min_by,
    struct,
)

from martwright.catalog import job
from martwright.functions.dates import day_of
from martwright.functions.money import money_or_zero, sum_money, revenue
from martwright.operators import scd
from martwright.operators.clustering import CENTRE_COLUMNS, ClusterModel, fit_clusters
from martwright.operators.ordering import band_number, compute_exact_quantiles
from martwright.plans.customers.changes import read_timeline
from martwright.plans.sales.lines import MEASURES, line_totals
from martwright.runtime import materialize
from martwright.sources.feeds import TILL_LINES
from martwright.sources.literals import create_literal_df
from martwright.warehouse import TableSpec, Warehouse

BEHAVIOUR_COLUMNS = ("recency_days", "frequency", "monetary")
SCORE_BANDS = 5
CLUSTER_COUNT = 5

BEHAVIOUR_MODEL = TableSpec(
    name="model_customer_behaviour",
    grain="one feature of one cluster centre, with the scaling of that feature",
    columns=CENTRE_COLUMNS,
    key=("cluster", "feature"),
)


@job
def customer_aggregated_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each active customer's first and last sale dates, receipt count, lifetime revenue and usual store."""
    latest = scd.get_latest_values(
        read_timeline(spark, source_dir, "segment"), "customer_key"
    )
    customers = latest.filter(~col("is_deleted"))
    lines = TILL_LINES.read(spark, source_dir).filter(isnotnull("customer_key"))
    receipt_counts = lines.groupBy("customer_key").agg(
        count_distinct("receipt_no").alias("receipt_count")
    )
    customer_store_totals = (
        TILL_LINES.once(
            lines,
            "customer_key",
            "store_code",
            day_of("sold_at").alias("day"),
            *MEASURES
        )
        .groupBy("customer_key", "store_code")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *line_totals()
        )
    )
    purchase_stats = customer_store_totals.groupBy("customer_key").agg(
        F.min("first_day").alias("first_sale_date"),
        F.max("last_day").alias("last_sale_date"),
        sum_money("revenue").alias("lifetime_revenue"),
        min_by("store_code", struct(-col("line_count"), "store_code")).alias(
            "usual_store"
        ),
    )
    enriched = customers.join(purchase_stats, "customer_key", "left").join(
        receipt_counts, "customer_key", "left"
    )
    return enriched.select(
        "customer_key",
        "segment",
        "first_sale_date",
        "last_sale_date",
        coalesce("receipt_count", lit(0)).alias("receipt_count"),
        money_or_zero("lifetime_revenue").alias("lifetime_revenue"),
        "usual_store",
    )


@job
def customer_behaviour_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each buyer recency, frequency and monetary (RFM) scores of 1 to 5 by exact quintile; 555 is the best tag."""
    rfm_metrics = materialize(compute_rfm_metrics(TILL_LINES.read(spark, source_dir)))
    quantiles = compute_exact_quantiles(rfm_metrics, BEHAVIOUR_COLUMNS, SCORE_BANDS)
    recency, frequency, monetary = (
        band_number(name, quantiles[name]) for name in BEHAVIOUR_COLUMNS
    )
    scores = {
        "r_score": SCORE_BANDS + 1 - recency,
        "f_score": frequency,
        "m_score": monetary,
    }
    return rfm_metrics.withColumns(scores).withColumn("tag", concat_ws("", *scores))


@job
def customer_behaviour_clusters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster buyers on their RFM metrics with k-means, and save the model.

    Use :func:`assign_clusters` to apply the saved model to new customers.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    rfm_metrics = materialize(compute_rfm_metrics(TILL_LINES.read(spark, source_dir)))
    model = fit_clusters(rfm_metrics, _features(), CLUSTER_COUNT)
    warehouse.table(BEHAVIOUR_MODEL).replace(
        create_literal_df(spark, model.to_rows(), BEHAVIOUR_MODEL.schema)
    )
    return assign_clusters(warehouse, rfm_metrics)


def assign_clusters(warehouse: Warehouse, rfm_metrics: DataFrame) -> DataFrame:
    """Add the saved model's nearest ``cluster`` to the output of :func:`compute_rfm_metrics`."""
    model = ClusterModel.from_rows(warehouse.table(BEHAVIOUR_MODEL).read().collect())
    return rfm_metrics.withColumn("cluster", model.nearest(_features())["number"])


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute days since last purchase, receipt count and total spend per known customer from raw sales lines."""
    max_sale_date = lines.agg(day_of(F.max("sold_at"))).scalar()
    customer_lines = lines.filter(isnotnull("customer_key"))
    return (
        TILL_LINES.once(
            customer_lines,
            "customer_key",
            "receipt_no",
            day_of("sold_at").alias("day"),
            *MEASURES
        )
        .groupBy("customer_key")
        .agg(
            F.max("day").alias("day"),
            count_distinct("receipt_no").alias("frequency"),
            revenue().alias("monetary"),
        )
        .select(
            "customer_key",
            datediff(max_sale_date, "day").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def _features() -> dict[str, Column]:
    """Return the RFM features, log-transformed so that a few outliers do not dominate the clustering."""
    return {
        name: log1p(greatest(col(name).cast("double"), lit(0.0)))
        for name in BEHAVIOUR_COLUMNS
    }
