"""Exact top-k search by inner product, with distributed histogram selection.

Queries and candidates are cogrouped into tiles of bounded size, and each tile scores all its pairs.
Tiles emit histograms rather than shuffling the full score matrix. The merged histograms identify the
bin containing each query's k-th score, and the next pass refines only that bin. Once a bin covers a
single value, a final pass emits the scores at or above it.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
)

from martwright.llm.frames import with_row_id, store, store_with_metrics

BLOCK_ROWS = 4096
BIN_BITS = 9
_QUERY_BATCH_SIZE = 256
_MAX_SCORE = 2**63 - 1


def quantize(embedding: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    components = embedding.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Find the ``k`` highest-scoring other rows for each ``(vec_id, vector)`` row matching ``is_query``.

    Vectors contain integers, and the score is their exact inner product, clamped to the range of a long.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending id,
    with nulls last.

    Vectors that are null or contain a null are excluded. Shorter vectors are zero-padded. Rows with
    duplicate ids are treated as separate queries and candidates. A query with fewer than ``k``
    candidates returns all of them. Empty input produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_vectors = vectors.filter(forall("vector", lambda x: x.isNotNull())).select(
        col("vec_id").cast("long"),
        col("vector").cast("array<long>"),
        is_query.alias("is_query"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    indexed_vectors, metrics = store_with_metrics(
        with_row_id(valid_vectors),
        all=count("*"),
        queries=count_if("is_query"),
        square=F.max(squared_norm),
    )
    # The largest squared norm bounds every absolute score; the margin covers rounding error in the norm.
    score_bound = min(math.ceil((metrics["square"] or 0) * 1.000001) + 1, _MAX_SCORE)
    block_counts = [
        max(1, math.ceil((metrics[side] or 0) / BLOCK_ROWS))
        for side in ("queries", "all")
    ]
    apply_to_tiles = partial(
        _map_tiles, indexed_vectors.drop("is_query"), *block_counts
    )

    # ``prefix`` holds the known leading bits of a query's k-th score, offset by ``score_bound``.
    # ``wanted`` is the number of its results that share that prefix.
    searches = indexed_vectors.filter("is_query").select(
        "row",
        "vec_id",
        "vector",
        lit(0).cast("long").alias("prefix"),
        lit(k).cast("long").alias("wanted"),
    )
    for shift in reversed(range(0, (2 * score_bound).bit_length(), BIN_BITS)):
        histograms = apply_to_tiles(
            searches,
            partial(_compute_histograms, score_bound, shift),
            "row long, bin long, count long",
        )
        searches = store(_narrow_searches(searches, histograms))

    top_candidates = apply_to_tiles(
        searches,
        partial(_select_top_candidates, score_bound),
        "row long, query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("row").orderBy(desc("score"), asc_nulls_last("vec_id"))
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _map_tiles(
    candidates: DataFrame,
    query_blocks: int,
    candidate_blocks: int,
    searches: DataFrame,
    work: Callable[[pa.Table, pa.Table], Iterator[dict]],
    columns: str,
) -> DataFrame:
    """Apply ``work`` to every pair of query and candidate blocks. It must yield dicts of long columns."""

    def group_by_tile(
        rows: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        block_id = pmod(xxhash64("row"), lit(num_blocks)).cast("int")
        other_block_ids = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        fields = [col(name).alias(name) for name in rows.columns]
        return rows.select(
            *fields, block_id.alias(block_col), other_block_ids.alias(other_block_col)
        ).groupBy("across", "down")

    def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {column.split()[0]: pa.int64() for column in columns.split(",")}
        )
        batches = (
            work(query_block, candidate_block.sort_by("vec_id"))
            if candidate_block.num_rows
            else ()
        )
        return pa.concat_tables(
            [schema.empty_table(), *(pa.table(batch, schema) for batch in batches)]
        )

    grouped_queries = group_by_tile(
        searches, "across", query_blocks, "down", candidate_blocks
    )
    return grouped_queries.cogroup(
        group_by_tile(candidates, "down", candidate_blocks, "across", query_blocks)
    ).applyInArrow(process_tile, columns)


def _narrow_searches(searches: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each search to the bin containing its lowest-ranked top-k result."""
    bin_counts = histograms.groupBy("row", "bin").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("row").orderBy(desc("bin"))
    ) - col("count")
    top_bins = (
        bin_counts.withColumn("above", count_above)
        .join(searches.select("row", "wanted"), "row")
        .filter("above < wanted")
    )
    cutoff_bins = top_bins.groupBy("row").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    updated_columns = {
        "prefix": shiftleft("prefix", BIN_BITS).bitwiseOR(col("bin")),
        "wanted": col("wanted") - col("above"),
    }
    return (
        searches.join(cutoff_bins, "row")
        .withColumns(updated_columns)
        .drop("bin", "above")
    )


def _compute_histograms(
    reach: int, shift: int, searches: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Yield bin counts for scores matching each search's prefix, omitting bins too low to affect the top k."""
    for batch, scores, is_not_self in _iter_score_batches(reach, searches, candidates):
        leading_bits = (scores.view(np.uint64) + np.uint64(reach)) >> shift
        matches_prefix = is_not_self & (
            leading_bits >> BIN_BITS
            == _to_column_vector(batch, "prefix").view(np.uint64)
        )
        flat_bin_indices = (np.arange(len(scores))[:, None] << BIN_BITS) | (
            leading_bits & ((1 << BIN_BITS) - 1)
        ).view(np.int64)
        counts = np.bincount(
            flat_bin_indices[matches_prefix], minlength=len(scores) << BIN_BITS
        ).reshape(len(scores), -1)
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_indices, bins = np.nonzero(
            (counts > 0) & (count_above < _to_column_vector(batch, "wanted"))
        )
        yield {
            "row": batch["row"].take(query_indices),
            "bin": bins,
            "count": counts[query_indices, bins],
        }


def _select_top_candidates(
    reach: int, searches: pa.Table, candidates: pa.Table
) -> Iterator[dict]:
    """Yield candidates above each query's k-th score, plus up to ``wanted`` ties with the smallest ids."""
    for batch, scores, is_not_self in _iter_score_batches(reach, searches, candidates):
        kth_scores = _to_column_vector(batch, "prefix") - reach
        is_tied = is_not_self & (scores == kth_scores)
        is_selected = (is_not_self & (scores > kth_scores)) | (
            is_tied & (is_tied.cumsum(axis=1) <= _to_column_vector(batch, "wanted"))
        )
        query_indices, candidate_indices = np.nonzero(is_selected)
        yield {
            "row": batch["row"].take(query_indices),
            "query_id": batch["vec_id"].take(query_indices),
            "vec_id": candidates["vec_id"].take(candidate_indices),
            "score": scores[query_indices, candidate_indices],
        }


def _iter_score_batches(
    reach: int, searches: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each batch of searches with its score matrix and a mask that excludes self-matches."""
    # float64 multiplication is fastest and is exact below 2**53; larger scores need Python integers.
    exact_dtype = np.float64 if reach < 2**53 else object
    candidate_matrix = _to_matrix(candidates, exact_dtype)
    for start in range(0, searches.num_rows, _QUERY_BATCH_SIZE):
        batch = searches.slice(start, _QUERY_BATCH_SIZE)
        query_matrix = _to_matrix(batch, exact_dtype)
        num_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
        scores = (
            (query_matrix[:, :num_dims] @ candidate_matrix[:, :num_dims].T)
            .clip(-reach, reach)
            .astype(np.int64)
        )
        yield batch, scores, _to_column_vector(batch, "row") != candidates[
            "row"
        ].to_numpy()


def _to_matrix(rows: pa.Table, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix.astype(dtype)


def _to_column_vector(rows: pa.Table, name: str) -> np.ndarray:
    return rows[name].to_numpy()[:, None]
