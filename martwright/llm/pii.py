"""PII detection using seed regexes and bootstrapped context patterns.

E-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The one or two words
before a mention are its patterns. Patterns and the strings they precede form a bipartite graph that is
scored iteratively: a pattern that mostly precedes known identifiers propagates its confidence to the
unknown ones it precedes, which in turn support further patterns. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from martwright.llm.frames import Counted, let, with_row_id, store, text_or_empty

# These regexes never backtrack or restart inside a run, so they take linear time and constant stack space.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
PII_KINDS = (*SEED_REGEXES, DISCOVERED_KIND)

# Candidate identifiers: delimited alphanumeric runs containing a digit or an @, or groups of digits.
_CANDIDATE_REGEX = (
    r"(?<![A-Za-z0-9._%+@/-])(?=[A-Za-z._%+/-]*+[0-9@])"
    r"[+@]?[A-Za-z0-9]++(?:(?:[._%+@/-]|(?<=[0-9]) (?=[0-9]))[A-Za-z0-9]++)*+"
)
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_CHARACTERS = 64
_TRAILING_WORD_REGEX = r"\p{L}[^\p{L}\p{N}]{1,4}\z"
# An unknown match penalises its pattern only slightly, since it may be an undiscovered identifier.
_UNKNOWN_MATCH_PENALTY = 0.1


@dataclass(frozen=True)
class PiiFindings:
    """``spans`` has ``doc_id`` and ``spans`` for each document; ``patterns`` has ``pattern`` and ``confidence``."""

    spans: DataFrame
    patterns: DataFrame


def detect_pii(
    docs: DataFrame,
    min_confidence: float = 0.7,
    min_support: int = 3,
    iterations: int = 3,
) -> PiiFindings:
    """Find seed matches in every text, learn context patterns from them, and use those to discover more identifiers.

    A span is ``(kind, start, end)`` in code points, with an exclusive end; a document's spans are ordered
    by ``PII_KINDS`` and then by start. Seeds of one kind are leftmost, non-overlapping matches; seeds of
    different kinds may overlap. A discovered identifier is flagged at every occurrence that overlaps no seed.

    A pattern is accepted if it precedes at least ``min_support`` distinct known identifiers and reaches
    ``min_confidence``. Confidence is the fraction of the pattern's occurrences in the corpus that are
    followed by a candidate identifier, times the smoothed fraction of those candidates that are known.

    Null or empty text has no spans, and long texts are not truncated. Each input row yields one output
    row, even with a null or duplicate id; duplicates add no support. Empty input yields no rows.
    """
    texts = docs.select("doc_id", text_or_empty())
    doc_mentions = store(
        with_row_id(
            texts.select("doc_id", _extract_mentions(col("text")).alias("mentions"))
        )
    )
    mentions = doc_mentions.select("row", inline("mentions"))
    is_seed = col("kind") != DISCOVERED_KIND

    seeds = (
        mentions.filter(is_seed)
        .select("instance", lit(1.0).alias("confidence"))
        .distinct()
    )
    graph = _build_pattern_graph(texts, mentions, min_support)
    known_instances = Counted.of(seeds)
    for _ in range(max(iterations, 1)):
        patterns = Counted.of(
            _score_patterns(graph, known_instances, min_support).filter(
                col("confidence") >= min_confidence
            )
        )
        if not patterns.count:
            break
        propagated_scores = patterns.attach_to(graph, ["pattern"], "inner").select(
            "instance", "confidence"
        )
        max_scores = (
            known_instances.rows.union(propagated_scores)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        prev_instances = known_instances
        known_instances = Counted.of(max_scores)
        if known_instances.count == prev_instances.count:
            break

    discovered = known_instances.attach_to(
        mentions.filter(~is_seed), ["instance"], "semi"
    )
    ranked_span = struct(
        array_position(lit(list(PII_KINDS)), col("kind")).alias("rank"),
        "kind",
        "start",
        "end",
    )
    spans_by_row = (
        mentions.filter(is_seed)
        .unionByName(discovered)
        .groupBy("row")
        .agg(collect_list(ranked_span).alias("found"))
    )
    spans = transform(
        sort_array(coalesce("found", array())), lambda span: span.dropFields("rank")
    )
    return PiiFindings(
        doc_mentions.join(spans_by_row, "row", "left").select(
            "doc_id", spans.alias("spans")
        ),
        patterns.rows,
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Build one edge per (pattern, instance) pair, with its count and the pattern's corpus frequency as ``uses``."""
    cooccurrences = mentions.select(explode("patterns").alias("pattern"), "instance")
    edges = store(cooccurrences.groupBy("pattern", "instance").count())
    supported_patterns = Counted.of(
        edges.groupBy("pattern")
        .count()
        .filter(col("count") >= min_support)
        .select("pattern")
    )
    words = texts.select(_extract_words(col("text")).alias("word"))
    prev_words = concat(array(lit(None).cast("string")), "word").alias("previous")
    bigrams = words.select(inline(arrays_zip("word", prev_words)))
    ngrams = bigrams.select(
        explode(array("word", concat("previous", lit(" "), "word"))).alias("pattern")
    )
    if supported_patterns.are_few:
        pattern_counts = (
            supported_patterns.attach_to(ngrams, ["pattern"], "semi")
            .groupBy("pattern")
            .count()
        )
    else:
        pattern_counts = (
            ngrams.groupBy("pattern").count().join(supported_patterns.rows, "pattern")
        )
    return store(
        Counted.of(pattern_counts.withColumnRenamed("count", "uses")).attach_to(
            edges, ["pattern"], "inner"
        )
    )


def _score_patterns(
    graph: DataFrame, known_instances: Counted, min_support: int
) -> DataFrame:
    evidence = F.sum("confidence")
    support = count("confidence")
    selectivity = least(F.sum("count") / F.max("uses"), lit(1.0))
    reliability = evidence / (
        evidence + _UNKNOWN_MATCH_PENALTY * (count("*") - support) + 1
    )
    by_pattern = known_instances.attach_to(graph, ["instance"]).groupBy("pattern")
    scored = by_pattern.agg(
        (selectivity * reliability).alias("confidence"), support.alias("support")
    )
    return scored.filter(col("support") >= min_support).drop("support")


def _extract_mentions(text: Column) -> Column:
    """Extract seed matches and the candidates that overlap no seed, each with its context patterns.

    Only a hash of the matched string is kept, so no PII is written to scratch space.
    """
    regexes = {**SEED_REGEXES, DISCOVERED_KIND: _CANDIDATE_REGEX}
    matches = sort_array(
        concat(*[_find_matches(text, kind, regex) for kind, regex in regexes.items()])
    )

    def drop_overlapping_candidates(spans: Column) -> Column:
        def should_keep(max_ends: Column, span: Column, index: Column) -> Column:
            overlaps = (get(max_ends, index - 1) > span["start"]) | (
                get(spans, index + 1)["start"] < span["end"]
            )
            return (span["kind"] != DISCOVERED_KIND) | ~coalesce(overlaps, lit(False))

        running_max_ends = _prefix_scan(spans["end"], greatest)
        return let(
            running_max_ends,
            lambda max_ends: F.filter(
                spans, lambda span, index: should_keep(max_ends, span, index)
            ),
        )

    return when(text.rlike("[0-9@]"), let(matches, drop_overlapping_candidates))


def _find_matches(text: Column, kind: str, regex: str) -> Column:
    """Return the valid matches of one regex, deriving offsets from the cumulative lengths of matches and gaps."""

    def locate_matches(parts: Column) -> Column:
        def build_mention(end: Column, index: Column) -> Column:
            value = parts[index]["value"]
            gap = parts[index]["gap"]
            mention = struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                lit(kind).alias("kind"),
                xxhash64(lower(value)).alias("instance"),
                let(
                    right(gap, lit(_CONTEXT_CHARACTERS)), _extract_context_patterns
                ).alias("patterns"),
            )
            return when(value.isNotNull() & _is_valid_match(kind, value), mention)

        lengths = transform(
            parts, lambda part: length(part["gap"]) + length(part["value"])
        )
        return array_compact(
            transform(_prefix_scan(lengths, lambda a, b: a + b), build_mention)
        )

    values = regexp_extract_all(text, lit(regex), 0)
    return let(
        arrays_zip(split(text, regex).alias("gap"), values.alias("value")),
        locate_matches,
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of counts by stride doubling, since appending takes quadratic time."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - stride), lit(0))
            ),
        )

    return aggregate(
        sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
    )


def _is_valid_match(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    match kind:
        case "ip":
            return forall(
                split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
            )
        case "card":
            return when(length(digits).between(16, 19), _passes_luhn(digits))
        case "phone":
            return length(digits).between(8, 15)
        case "email":
            return lit(True)
        case _:
            return length(value) >= _MIN_CANDIDATE_LENGTH


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, index: digit * (index % 2 + 1))
    return (
        aggregate(
            weighted,
            lit(0),
            lambda total, term: total + term - 9 * (term > 9).cast("int"),
        )
        % 10
        == 0
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _extract_context_patterns(before: Column) -> Column:
    def get_trailing_ngrams(words: Column) -> Column:
        last_word = try_element_at(words, lit(-1))
        return array_compact(
            array(
                last_word, concat(try_element_at(words, lit(-2)), lit(" "), last_word)
            )
        )

    return when(
        before.rlike(_TRAILING_WORD_REGEX),
        let(_extract_words(before), get_trailing_ngrams),
    )
