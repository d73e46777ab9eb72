"""Build small DataFrames from literal values, such as run metrics."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Embed ``rows`` in the query plan as one literal. Unlike ``createDataFrame``, this starts no Python worker."""
    parsed = from_json(
        lit(json.dumps(list(rows), default=str)),
        ArrayType(schema),
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
