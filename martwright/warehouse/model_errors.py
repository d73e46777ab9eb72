"""Log model error metrics measured on holdout data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from martwright.functions.columns import ColumnOrName, as_column
from martwright.warehouse.history import Load
from martwright.warehouse.spec import TableSpec
from martwright.warehouse.tables import Warehouse

MODEL_ERRORS = TableSpec(
    name="model_errors",
    grain="one evaluation of one model",
    columns="""model string NOT NULL, rows_scored bigint NOT NULL,
        mean_absolute_error double, baseline_mean_absolute_error double""",
)


def record_errors(
    warehouse: Warehouse,
    model_name: str,
    holdout_df: DataFrame,
    label_col: str,
    prediction_col: str,
    baseline: ColumnOrName,
) -> Load:
    """Append the mean absolute errors of a model and its naive baseline to :data:`MODEL_ERRORS`."""
    metrics_df = holdout_df.agg(
        lit(model_name).alias("model"),
        count("*").alias("rows_scored"),
        avg(F.abs(col(label_col) - col(prediction_col))).alias("mean_absolute_error"),
        avg(F.abs(col(label_col) - as_column(baseline))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    return warehouse.table(MODEL_ERRORS).append(metrics_df)
