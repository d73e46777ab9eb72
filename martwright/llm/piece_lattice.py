"""Segmenting words on a lattice that is built by a join and searched by a fold.

Each substring of a word that is a piece is an edge. Viterbi then keeps, for each position, the best
edge that ends there. Under a unigram model an edge weighs its log probability. BPE scores are only
merge ranks, and their sum would pick other pieces than the merges do. There an edge weighs 0 if no
merge would cross from the piece before it, and minus infinity if one would; exactly one path is free.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    exists,
    explode,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from martwright.llm.frames import let
from martwright.llm.piece_model import PieceModel

# The edges of a word that end after one position and up to another.
EdgeRange = Callable[[Column, Column], Column]


def segment_words(words: DataFrame, pieces: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` to distinct rows with a short, non-empty ``word``.

    Words that are partitioned by ``word`` stay where they are: the pieces come to them.
    """
    # The edges of sorted words come out in the order in which they are grouped again.
    ends = words.sortWithinPartitions("word").withColumn(
        "end", explode(sequence(lit(1), F.length("word")))
    )
    earliest = greatest(col("end") - model.longest_piece, lit(0))
    spans = ends.withColumn("start", explode(sequence(earliest, col("end") - 1)))
    length = col("end") - col("start")
    substrings = spans.withColumn("piece", substring("word", col("start") + 1, length))
    # A single character is an edge even if it is no piece, so that every word has a path.
    edges = substrings.join(broadcast(pieces), "piece", "left").filter(
        col("id").isNotNull() | (length == 1)
    )

    if model.is_bpe:
        weights = [(col("start") + col("seam")).alias("seam"), "rank", "head", "tail"]
    else:
        weights = [coalesce("score", lit(model.unknown_score)).alias("score")]
    # The generator has each edge built by generated code, so that the aggregate only copies its bytes.
    edge = explode(array(struct("end", "start", "id", *weights))).alias("edge")
    grouped = edges.select(*words.columns, edge).groupBy(*words.columns)
    lattices = grouped.agg(sort_array(collect_list("edge")).alias("edges"))
    path = let(col("edges"), lambda lattice: _best_path(lattice, model))
    return lattices.select(
        *words.columns,
        flatten(transform(path, lambda step: _edge_token_ids(step, model))).alias("ids")
    )


def _best_path(edges: Column, model: PieceModel) -> Column:
    """The edges of the best path through ``edges``, which are sorted by end and then by start."""
    forward = _free_path_backpointers if model.is_bpe else _viterbi_backpointers
    positions = sequence(lit(1), F.length("word"))

    def first_after_each_position(ends: Column) -> Column:
        firsts = transform(
            positions, lambda position: array_position(ends, position).cast("int")
        )
        return array_append(firsts, size(ends) + 1)

    def search(first_after: Column) -> Column:
        def ending_within(after: Column, until: Column) -> Column:
            return F.slice(
                edges, first_after[after], first_after[until] - first_after[after]
            )

        return forward(ending_within, positions, edges[0])

    return let(
        let(let(edges["end"], first_after_each_position), search), _backtrack_path
    )


def _viterbi_backpointers(
    ending_within: EdgeRange, positions: Column, filler: Column
) -> Column:
    """For each position, the last edge of the path with the highest total up to it."""

    def cell(total: Column, edge: Column) -> Column:
        return struct(
            total.alias("total"),
            (-edge["start"]).alias("longer_wins_ties"),
            edge.alias("edge"),
        )

    def advance(best: Column, position: Column) -> Column:
        arriving = ending_within(position - 1, position)
        extended = transform(
            arriving,
            lambda edge: cell(best[edge["start"]]["total"] + edge["score"], edge),
        )
        return array_append(best, array_max(extended))

    return aggregate(positions, array(cell(lit(0.0), filler)), advance)["edge"]


def _free_path_backpointers(
    ending_within: EdgeRange, positions: Column, filler: Column
) -> Column:
    """For each position, the last edge of the free path up to it. Once that is found, shorter ones are skipped."""

    def is_crossed(before: Column, edge: Column) -> Column:
        border = edge["start"]

        def merges_first(merge: Column) -> Column:
            right_lasts = get(edge["head"], merge["end"] - border)
            left_lasts = get(before["tail"], border - merge["start"])
            return (
                merge["seam"].eqNullSafe(border)
                & (merge["rank"] <= right_lasts)
                & (merge["rank"] < left_lasts)
            )

        # A single character comes last, when no other edge is left to be free.
        return (
            edge["seam"].isNotNull()
            & (border > 0)
            & exists(ending_within(border, edge["end"]), merges_first)
        )

    def advance(best: Column, position: Column) -> Column:
        def choose(chosen: Column, edge: Column) -> Column:
            stays = (chosen["end"] == position) | is_crossed(best[edge["start"]], edge)
            return when(stays, chosen).otherwise(edge)

        return array_append(
            best, aggregate(ending_within(position - 1, position), filler, choose)
        )

    return aggregate(positions, array(filler), advance)


def _backtrack_path(last_edges: Column) -> Column:
    def step(path: Column, edge: Column) -> Column:
        return when(
            edge["end"] == path[0]["start"], array_prepend(path, edge)
        ).otherwise(path)

    return aggregate(reverse(last_edges), F.slice(last_edges, -1, 1), step)


def _edge_token_ids(edge: Column, model: PieceModel) -> Column:
    unknown = array(lit(model.unknown_id))
    if model.first_byte_id is not None:
        hex_bytes = regexp_extract_all(
            F.hex(substring("word", edge["end"], 1)), lit(".."), 0
        )
        unknown = transform(
            hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + model.first_byte_id
        )
    return when(edge["id"].isNotNull(), array(edge["id"])).otherwise(unknown)
