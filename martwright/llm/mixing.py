"""Mix sources into a single training stream with time-varying weights.

A source's schedule gives its weight at evenly spaced knots from the start of training (0) to the
end (1), with linear interpolation between them. The area under it sets the source's word budget.
The source's documents are concatenated in a seeded random order, and each is scheduled at the point
where the source's cumulative demand reaches the document's midpoint.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    element_at,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from martwright.llm.frames import let, store, store_with_metrics, text_or_empty
from martwright.operators.ordering import with_running_totals


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign the schedules in ``cycle`` to sources round-robin, in code point order with nulls last."""
    sources = docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    ranked = with_running_totals(sources, ["unnamed", "source"], {"rank": lit(1)})
    schedules = array(
        *[lit([float(weight) for weight in weights]) for weights in cycle]
    )
    return ranked.select(
        "source",
        get(schedules, ((col("rank") - 1) % len(cycle)).cast("int")).alias("weights"),
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled. ``docs`` must also have a ``source`` column.

    ``schedules`` has one row per ``source`` with its ``weights``. A budget of ``volume`` times the corpus
    size is split across sources in proportion to their mean weights. Each is capped at ``max_epochs``
    times its own size, and any shortfall is redistributed to the others. ``size`` defaults to word count.

    For each row, returns its columns as the struct ``fields``, then ``size``, ``source_size``, the source's
    ``target``, ``taken`` (words sampled) and ``positions`` (when it is sampled, from 0 to 1).
    Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Sources with no schedule or zero weight contribute nothing, nor
    do null or empty texts; null or negative weights count as 0. Duplicate rows are separate documents,
    and the order is deterministic except among rows with the same id, size and source. Empty input
    produces empty output.
    """
    # Keeps both levels of the running sum at about sqrt(n) rows per window partition, even with a skewed source.
    bucket_count = math.isqrt(docs.count()) + 1
    sized = docs.select(
        struct("*").alias("fields"),
        struct("source").alias("origin"),
        coalesce(word_count() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
    )
    hashed = sized.withColumn("draw", xxhash64("fields.doc_id", "size", lit(seed)))
    bucketed = hashed.withColumn("cell", floor(col("draw") / 2.0**64 * bucket_count))

    bucket_sizes = store(
        bucketed.groupBy("origin", "cell").agg(F.sum("size").alias("cell_size"))
    )
    bucket_offsets = bucket_sizes.withColumn(
        "cell_start", _exclusive_running_sum("cell_size", ["origin"], ["cell"])
    )
    targets = bucket_offsets.join(
        _compute_source_targets(bucket_sizes, schedules, volume, max_epochs), "origin"
    )
    start = col("cell_start") + _exclusive_running_sum(
        "size", ["origin", "cell"], ["draw", "size"]
    )
    with_midpoints = bucketed.join(targets, ["origin", "cell"]).withColumn(
        "middle", start + col("size") / 2
    )

    epochs = sequence(lit(0), lit(max(math.ceil(max_epochs) - 1, 0)))
    offsets = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    sampled_offsets = F.filter(
        offsets, lambda x: (x < col("target")) & (col("size") > 0)
    )
    plan = with_midpoints.withColumn(
        "positions",
        transform(sampled_offsets, lambda x: _inverse_schedule_cdf(x / col("target"))),
    )
    sampled_size = col("size") * F.size("positions")
    return plan.select(
        "fields",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "positions",
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one ``(position, epoch, fields)`` row per sample, globally sorted by position."""
    samples = plan.select(posexplode("positions").alias("epoch", "position"), "fields")
    return samples.select("position", "epoch", "fields").orderBy(
        "position", "fields.doc_id"
    )


def _exclusive_running_sum(
    value_col: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _compute_source_targets(
    bucket_sizes: DataFrame, schedules: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Return each source's size, ``weights``, cumulative ``areas`` under the schedule at each knot, and target."""
    clamped_weights = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    constant_weights = array_repeat(coalesce(get(clamped_weights, 0), lit(0.0)), 2)
    knots = col("weights")

    def cumulative_area(knot: Column, index: Column) -> Column:
        return (
            aggregate(F.slice(knots, 1, index + 1), lit(0.0), lambda acc, x: acc + x)
            - (knots[0] + knot) / 2
        )

    source_weights = schedules.groupBy(struct("source").alias("origin")).agg(
        F.max(knots).alias("weights")
    )
    sources, metrics = store_with_metrics(
        bucket_sizes.groupBy("origin")
        .agg(F.sum("cell_size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn(
            "weights",
            when(F.size(clamped_weights) > 1, clamped_weights).otherwise(
                constant_weights
            ),
        )
        .withColumn("areas", transform(knots, cumulative_area))
        .withColumn("weight", element_at("areas", -1) / (F.size(knots) - 1))
        .withColumn("limit", col("source_size") * float(max_epochs)),
        size=F.sum("source_size"),
    )
    level = _solve_water_filling_level(
        sources.filter("weight > 0"), volume * (metrics["size"] or 0)
    )
    target = when(col("weight") > 0, least("limit", col("weight") * level)).otherwise(
        0.0
    )
    return sources.select(
        "origin", "source_size", "weights", "areas", target.alias("target")
    )


def _solve_water_filling_level(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight that meet ``budget``, with each source capped at its limit."""
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = col("weight") * level >= col("limit")
        capped_count, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("limit"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return level
        level = (budget - (capped_total or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Invert the schedule's CDF to find when a source has contributed ``fraction`` of its target."""
    weights, areas = col("weights"), col("areas")
    segment_count = F.size(weights) - 1
    target_area = fraction * element_at(areas, -1)

    def solve_segment(index: Column) -> Column:
        remainder = target_area - areas[index]
        weight = weights[index]
        slope = weights[index + 1] - weights[index]
        weight_at_target = sqrt(
            greatest(weight * weight + 2 * slope * remainder, lit(0.0))
        )
        return (
            index
            + coalesce(try_divide(2 * remainder, weight + weight_at_target), lit(0.0))
        ) / segment_count

    return let(
        F.size(
            F.filter(F.slice(areas, 1, segment_count), lambda area: area <= target_area)
        )
        - 1,
        solve_segment,
    )
