"""Near-duplicate detection by exact Jaccard similarity of word shingles, with multiple-global-order filtering.

Documents with identical shingle sets collapse into one node. Nodes that share a prefix token under the
first order go into the same bucket. A candidate pair is verified only if it also shares a prefix token
under every other order, so the prefix filters intersect without introducing false negatives.

Clustering never requires an all-pairs comparison within a group of near duplicates. Bucket members are
first compared only with the bucket's leader, and after that only cross-component pairs are checked.
Pairs within a component are compared only when link counts are requested.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    forall,
    inline,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
    zip_with,
)

from martwright.llm.components import connected_components
from martwright.llm.frames import (
    Counted,
    document_key,
    limit_arrow_batch_size,
    filter_documents,
    with_row_id,
    store,
    store_with_metrics,
    text_or_empty,
)
from martwright.llm.shingles import PARITY_WORDS, profile_documents, with_shingles
from martwright.runtime import get_shuffle_partitions

# Bucket leaders are reselected until unresolved pairs per member drop to this limit, or progress stalls.
OPEN_PAIRS_PER_MEMBER = 1000
TILE_MEMBERS = 256


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    count_links: bool = False,
) -> DataFrame:
    """Group documents linked, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    A document's shingle set holds its distinct ``width``-word n-grams with ASCII letters lowercased, or
    its entire word sequence if that is shorter. Shingles are compared by 64-bit hash.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group),
    ``group_size``, ``kept`` (true for one row per group) and ``document``. ``count_links`` adds
    ``n_links``, the exact number of other rows it is directly linked to, at a cost quadratic in the
    number of distinct shingle sets in a group.

    Null texts and texts without words are never linked, and long texts are not truncated. The
    threshold is inclusive. Null ids sort last, and exactly one of a set of duplicate rows is kept.
    Empty input produces empty output.
    """
    if width < 1 or orders < 2 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, orders at least 2, and threshold in (0, 1]"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = limit_arrow_batch_size(docs.select(document_key(), text_or_empty()))
    profiles = store(
        with_row_id(profile_documents(texts, width, exact_threshold, orders))
    )

    rows = profiles.select("row", "document", "size", "digest")
    by_digest = (
        rows.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("count"))
    )
    merged = (
        Counted.of(by_digest.filter("count > 1").drop("count"))
        .attach_to(rows, ["digest"])
        .drop("digest")
    )
    members, metrics = store_with_metrics(
        merged.withColumn("node", coalesce("node", "row")),
        copies=count_if(col("node") != col("row")),
    )
    duplicates = Counted(members.filter("node != row").select("row"), metrics["copies"])
    nodes = duplicates.attach_to(profiles, ["row"], "anti").withColumnRenamed(
        "row", "node"
    )
    similarity_join = _SimilarityJoin(
        texts, nodes if duplicates.are_few else store(nodes), width, exact_threshold
    )
    grouped = _with_root(members, similarity_join.components())

    sort_key = struct(
        isnull("document.doc_id").alias("unnamed"), "document.doc_id", "row"
    )
    groups = grouped.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    representative = coalesce("first", sort_key)
    return (
        Counted.of(groups.filter("group_size > 1"))
        .attach_to(
            similarity_join.with_link_counts(grouped) if count_links else grouped,
            ["root"],
        )
        .select(
            "document.doc_id",
            col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (col("row") == representative["row"]).alias("kept"),
            "document",
            *(["n_links"] if count_links else []),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per :func:`near_duplicates` group, preserving all columns."""
    return filter_documents(
        docs, partial(near_duplicates, width=width, threshold=threshold)
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """A set similarity self-join that finds links between nodes.

    A posting is a node's entry in a ``token`` bucket. It holds the set's ``size`` and ``rest``, the length
    of the suffix starting at that token, which bounds the overlap of any pair that first matches there.
    """

    texts: DataFrame
    profiles: DataFrame
    width: int
    threshold: Fraction

    def components(self) -> Counted:
        """Return the connected component ``root`` of each linked ``node``."""
        postings = self.profiles.select(
            "node", "size", posexplode("tokens").alias("place", "token")
        )
        postings = postings.select(
            "node", "token", "size", (col("size") - col("place")).alias("rest")
        )
        roots = Counted(postings.select("node", col("node").alias("root")).limit(0), 0)
        prev_pairs = math.inf
        for iteration in count():
            leaders = Counted.of(_select_bucket_leaders(postings, iteration))
            leader_pairs = store(
                leaders.attach_to(postings, ["token"], "inner").filter("node != other")
            )
            roots = self._linked(roots, leader_pairs.filter(self._rests_suffice()))
            non_leaders = _with_root(leader_pairs.select(*postings.columns), roots)
            buckets, metrics = store_with_metrics(
                _find_unresolved_buckets(non_leaders),
                buckets=F.count("*"),
                members=F.sum("members"),
                pairs=F.sum(col("outsiders").cast("double") * col("members")),
            )
            if not metrics["buckets"]:
                return roots
            unresolved = store(
                Counted(buckets, metrics["buckets"]).attach_to(
                    non_leaders, ["token"], "inner"
                )
            )
            if (
                metrics["pairs"] <= OPEN_PAIRS_PER_MEMBER * metrics["members"]
                or metrics["pairs"] > 0.9 * prev_pairs
            ):
                return self._linked(roots, self._pairs_across_components(unresolved))
            postings = unresolved.select(*postings.columns)
            prev_pairs = metrics["pairs"]

    def with_link_counts(self, rows: DataFrame) -> DataFrame:
        """Add ``n_links`` to rows with ``node`` and ``root`` columns. Rows sharing a node all link to each other."""
        nodes = store(rows.groupBy("node", "root").agg(F.count("*").alias("copies")))
        intra_node_links = nodes.filter("copies > 1").select(
            "node", (col("copies") - 1).alias("links")
        )
        counts = intra_node_links.union(self._links_within_components(nodes)).groupBy(
            "node"
        )
        return (
            Counted.of(counts.agg(F.sum("links").alias("n_links")))
            .attach_to(rows, ["node"])
            .fillna(0, ["n_links"])
        )

    def _links_within_components(self, nodes: DataFrame) -> DataFrame:
        """Count the ``links`` from each ``node`` to the rows of other nodes.

        Sets are compared and links aggregated within bounded-size tiles, so pairs are never shuffled or materialized.
        """
        component_sizes = Counted.of(
            nodes.groupBy("root")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        profiles = self.profiles.select("node", "document", "size", "parity")
        linked_nodes = Counted.of(
            component_sizes.attach_to(nodes, ["root"], "inner").join(profiles, "node")
        )
        shingle_sets = linked_nodes.attach_to(
            self._sets(linked_nodes), ["node"], "inner"
        )
        columns = ["copies", "size", "parity", "shingles"]
        left = shingle_sets.select(
            "root",
            _assign_tile("members").alias("across"),
            _explode_tiles("members").alias("down"),
            "node",
            *columns,
        )
        right = shingle_sets.select(
            "root",
            _explode_tiles("members").alias("across"),
            _assign_tile("members").alias("down"),
            col("node").alias("other"),
            *[col(name).alias(f"other_{name}") for name in columns],
        )
        # Tiles are small but compute-heavy, so set the partition count explicitly instead of leaving it to AQE.
        tile_keys = ["root", "across", "down"]
        num_partitions = get_shuffle_partitions(nodes.sparkSession)
        left, right = (
            side.filter("across <= down").repartition(num_partitions, *tile_keys)
            for side in (left, right)
        )
        is_canonical = (col("across") < col("down")) | (col("node") < col("other"))
        links = (
            left.hint("merge")
            .join(right, tile_keys)
            .filter(is_canonical & self._parities_agree() & self._sets_agree())
        )
        endpoints = [
            struct(col(endpoint).alias("node"), col(weight).alias("links"))
            for endpoint, weight in (("node", "other_copies"), ("other", "copies"))
        ]
        return (
            links.select(inline(array(*endpoints)))
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )

    def _pairs_across_components(self, postings: DataFrame) -> DataFrame:
        """Pair members outside a bucket's largest component with its other components, in bounded-size tiles."""
        postings = postings.join(self.profiles.select("node", "parity"), "node")
        columns = ["size", "rest", "root", "parity"]
        non_main_members = postings.filter("root != main").select(
            "token",
            _assign_tile("outsiders").alias("across"),
            _explode_tiles("members").alias("down"),
            "main",
            "node",
            *columns,
        )
        all_members = postings.select(
            "token",
            _explode_tiles("outsiders").alias("across"),
            _assign_tile("members").alias("down"),
            col("node").alias("other"),
            *[col(name).alias(f"other_{name}") for name in columns],
        )
        is_canonical = (col("other_root") == col("main")) | (
            col("root") < col("other_root")
        )
        pairs = non_main_members.join(all_members, ["token", "across", "down"])
        return pairs.filter(
            is_canonical & self._rests_suffice() & self._parities_agree()
        )

    def _linked(self, roots: Counted, candidates: DataFrame) -> Counted:
        """Verify the ``(node, other)`` pairs in ``candidates`` and return ``roots`` updated with the new links."""
        pairs = Counted.of(candidates.select("node", "other").distinct())
        for filter_pairs in (self._pass_all_orders, self._verify):
            if pairs.count:
                pairs = Counted.of(filter_pairs(pairs).select("node", "other"))
        return (
            connected_components(roots.rows.union(pairs.rows)) if pairs.count else roots
        )

    def _pass_all_orders(self, pairs: Counted) -> DataFrame:
        profiles = _filter_paired_nodes(
            self.profiles.select("node", "size", "prefixes", "parity"), pairs
        )
        overlaps = zip_with("prefixes", "other_prefixes", arrays_overlap)
        return _join_pair_attributes(pairs.rows, profiles).filter(
            self._parities_agree() & forall(overlaps, lambda x: x)
        )

    def _verify(self, pairs: Counted) -> DataFrame:
        paired_nodes = Counted(
            _filter_paired_nodes(self.profiles.select("node", "document"), pairs),
            2 * pairs.count,
        )
        return _join_pair_attributes(pairs.rows, self._sets(paired_nodes)).filter(
            self._sets_agree()
        )

    def _sets(self, wanted: Counted) -> DataFrame:
        texts = (
            wanted.attach_to(self.texts, ["document"], "inner")
            .select("node", "text")
            .distinct()
        )
        return store(with_shingles(texts, self.width))

    def _sets_agree(self) -> Column:
        overlap = size(array_intersect("shingles", "other_shingles"))
        return self._reaches(overlap, size("shingles") + size("other_shingles"))

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets sharing ``overlap`` shingles, with sizes summing to ``total_size``, meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= total_size.cast("long") * numerator
        )

    def _rests_suffice(self) -> Column:
        return self._reaches(
            least("rest", "other_rest"), col("size") + col("other_size")
        )

    def _parities_agree(self) -> Column:
        """Apply the parity bitmap filter: each differing bit implies a shingle present in only one of the sets."""
        xor_words = (
            col("parity")[word].bitwiseXOR(col("other_parity")[word])
            for word in range(PARITY_WORDS)
        )
        total_size = col("size") + col("other_size")
        return self._reaches(
            shiftright(total_size - sum(map(bit_count, xor_words)), 1), total_size
        )


def _select_bucket_leaders(postings: DataFrame, iteration: int) -> DataFrame:
    """Pick each shared token's leader: the member with the lowest share of rarer shingles, so the likeliest original."""
    centrality = shiftleft(floor(1024 * col("rest") / col("size")), 50)
    score = centrality + shiftrightunsigned(xxhash64("node", lit(iteration)), 14)
    aliases = {"node": "other", "size": "other_size", "rest": "other_rest"}
    buckets = postings.groupBy("token").agg(
        F.count("*").alias("members"),
        *[max_by(name, score).alias(alias) for name, alias in aliases.items()],
    )
    return buckets.filter("members > 1").drop("members")


def _find_unresolved_buckets(postings: DataFrame) -> DataFrame:
    """Return multi-component buckets with their largest component (``main``) and the count outside it (``outsiders``)."""
    buckets = postings.groupBy("token", "root").count().groupBy("token")
    members = F.sum("count")
    return buckets.agg(
        members.alias("members"),
        max_by("root", "count").alias("main"),
        (members - F.max("count")).alias("outsiders"),
    ).filter("outsiders > 0")


def _assign_tile(count_col: str) -> Column:
    return pmod(xxhash64("node"), ceil(col(count_col) / TILE_MEMBERS))


def _explode_tiles(count_col: str) -> Column:
    return explode(sequence(lit(0), ceil(col(count_col) / TILE_MEMBERS) - 1))


def _with_root(rows: DataFrame, roots: Counted) -> DataFrame:
    return roots.attach_to(rows, ["node"]).withColumn("root", coalesce("root", "node"))


def _filter_paired_nodes(nodes: DataFrame, pairs: Counted) -> DataFrame:
    endpoints = pairs.rows.select(explode(array("node", "other")).alias("node"))
    return store(
        nodes.join(
            broadcast(endpoints) if pairs.are_few else endpoints.distinct(),
            "node",
            "semi",
        )
    )


def _join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the columns of ``nodes`` for ``node``, and again with the prefix ``other_`` for ``other``.

    Both are plain shuffle joins, so AQE can split partitions skewed by high-degree nodes.
    """
    other_nodes = nodes.toDF("other", *[f"other_{name}" for name in nodes.columns[1:]])
    return pairs.join(other_nodes, "other").join(nodes, "node")
