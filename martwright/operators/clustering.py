"""Deterministic k-means on standardised features, with the model stored as plain numeric values."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    lit,
    stddev_pop,
    struct,
)

from martwright.functions.columns import alias_columns

CENTRE_COLUMNS = """cluster int NOT NULL, feature string NOT NULL, centre double NOT NULL,
    mean double NOT NULL, deviation double NOT NULL"""
# Round model values, because the low-order bits of floating-point sums vary with task order.
_DIGITS = 8


@dataclass(frozen=True)
class ClusterModel:
    """The mean and standard deviation of each feature, and the cluster centres in standardised units."""

    scaling: Mapping[str, tuple[float, float]]
    centres: Sequence[Mapping[str, float]]

    def standardised(self, features: Mapping[str, Column]) -> dict[str, Column]:
        """Scale the features to zero mean and unit variance. A constant feature becomes 0."""
        return {
            name: (features[name] - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in self.scaling.items()
        }

    def nearest(self, features: Mapping[str, Column]) -> Column:
        """Return the nearest centre's 0-based ``number`` and squared ``distance``, or null if there are no centres."""
        if not self.centres:
            return lit(None).cast("struct<distance double, number int>")
        point = self.standardised(features)
        distances = [
            sum((point[name] - centre[name]) ** 2 for name in point)
            for centre in self.centres
        ]
        candidates = [
            struct(distance.alias("distance"), lit(label).alias("number"))
            for label, distance in enumerate(distances)
        ]
        return array_min(array(*candidates))

    def to_rows(self) -> list[dict[str, Any]]:
        """Serialize the model to rows with the :data:`CENTRE_COLUMNS` schema."""
        return [
            {
                "cluster": label,
                "feature": name,
                "centre": centre[name],
                "mean": mean,
                "deviation": stddev,
            }
            for label, centre in enumerate(self.centres)
            for name, (mean, stddev) in self.scaling.items()
        ]

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> "ClusterModel":
        """Deserialize a model from rows in the :meth:`to_rows` format."""
        scaling = {row.feature: (row.mean, row.deviation) for row in sorted(rows)}
        labels = sorted({row.cluster for row in rows})
        return cls(
            scaling,
            [
                {row.feature: row.centre for row in rows if row.cluster == label}
                for label in labels
            ],
        )


def fit_clusters(df: DataFrame, features: Mapping[str, Column], k: int) -> ClusterModel:
    """Fit ``k`` cluster centres on all rows of ``df``, capped at the number of distinct points.

    The model does not depend on input partitioning: duplicate points are merged into one weighted
    point, then partitioned and sorted by value before k-means runs with a fixed seed.
    """
    points_df = df.select(*alias_columns(features))
    moments = [struct(avg(name), stddev_pop(name)).alias(name) for name in features]
    summary = points_df.agg(count("*").alias("_size"), *moments).first()
    if not summary["_size"]:
        return ClusterModel({}, [])
    scaling = {
        name: (round(summary[name][0], _DIGITS), round(summary[name][1], _DIGITS))
        for name in features
    }

    model = ClusterModel(scaling, [dict.fromkeys(features, 0.0)])
    if any(stddev for _, stddev in scaling.values()):
        model = replace(
            model, centres=_search_centres(points_df, model, k, summary["_size"])
        )
    return _reseed_empty_clusters(points_df, model, k)


def _search_centres(
    points_df: DataFrame, model: ClusterModel, k: int, row_count: int
) -> list[dict[str, float]]:
    # Depends only on the data and grows sublinearly: one partition for a thousand rows, about 1,000 for a billion.
    num_partitions = math.isqrt(row_count) // 32 + 1
    training_df = (
        points_df.groupBy(*points_df.columns)
        .count()
        .repartition(num_partitions, *points_df.columns)
        .sortWithinPartitions(*points_df.columns)
        .select(
            array_to_vector(
                array(*model.standardised(_get_feature_columns(points_df)).values())
            ).alias("features"),
            "count",
        )
    )
    kmeans_model = KMeans(k=k, seed=1, weightCol="count", tol=1e-2).fit(training_df)
    centres = sorted(
        [round(float(value), _DIGITS) for value in centre]
        for centre in kmeans_model.clusterCenters()
    )
    return [dict(zip(points_df.columns, centre)) for centre in centres]


def _reseed_empty_clusters(
    points_df: DataFrame, model: ClusterModel, k: int
) -> ClusterModel:
    """Drop empty clusters and reseed at the farthest point until ``k`` are non-empty or every point is a centre."""
    features = _get_feature_columns(points_df)
    while True:
        nearest = model.nearest(features)
        scored_point = struct(
            nearest["distance"].alias("_distance"),
            *alias_columns(model.standardised(features))
        )
        assigned_labels, farthest_point = points_df.agg(
            collect_set(nearest["number"]), F.max(scored_point)
        ).first()
        centres = [model.centres[label] for label in sorted(assigned_labels)]
        if len(centres) == k or not farthest_point["_distance"]:
            return replace(model, centres=centres)
        model = replace(
            model, centres=[*centres, {name: farthest_point[name] for name in features}]
        )


def _get_feature_columns(points_df: DataFrame) -> dict[str, Column]:
    return {name: col(name) for name in points_df.columns}
