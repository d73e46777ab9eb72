"""Jobs that run each corpus operator on a directory with the ``documents``, ``pages`` and ``embeddings`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    get,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from martwright.llm.exact_dedup import exact_duplicates
from martwright.llm.frames import store
from martwright.llm.jaccard_join import near_duplicates
from martwright.llm.language_id import identify_languages, train_language_model
from martwright.llm.mixing import plan_mix, assign_schedules_round_robin, word_count
from martwright.llm.piece_codec import encode_documents
from martwright.llm.pii import SEED_REGEXES, detect_pii
from martwright.llm.substring_dedup import remove_repeated_spans
from martwright.llm.token_counts import count_tokens
from martwright.llm.top_k import quantize, top_inner_products
from martwright.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_pages

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
# Weights at the start, middle and end of training: decreasing, peaked and increasing schedules with means of 5, 2 and 1.
CURRICULUM = ((7, 5, 3), (1, 3, 1), (0.5, 1, 1.5))
MIX_VOLUME, MAX_EPOCHS = 1.5, 2
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, in which the largest id is the one to keep."""
    return exact_duplicates(read_table(spark, source_dir, "documents")).drop("document")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how many words the curriculum samples from each document, and at which positions in training."""
    sizes = store(
        read_table(spark, source_dir, "documents").select(
            "doc_id", "source", word_count().alias("words")
        )
    )
    plan = plan_mix(
        sizes,
        assign_schedules_round_robin(sizes, CURRICULUM),
        MIX_VOLUME,
        MAX_EPOCHS,
        size=col("words"),
    )
    sorted_plan = plan.orderBy(get("positions", 0).asc_nulls_last(), "fields.doc_id")
    return sorted_plan.select(
        "fields.doc_id", "size", "source_size", "target", "taken", "positions"
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII counts by seed kind, a digest of its seed spans, and all its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return detect_pii(read_table(spark, source_dir, "documents")).spans.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_REGEXES
        ],
        sha2(format_spans(filter_spans(*SEED_REGEXES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated spans of 20 or more words, returning per-document word counts and a digest of the remaining text."""
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_spans(
        read_table(spark, source_dir, "documents"), min_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def piece_encoding(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check that the ids decode back to the original text."""
    return encode_and_verify(
        read_table(spark, source_dir, "documents"),
        get_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens``, with a digest of the decoded text and a ``round_trip`` flag."""
    token_count = size("ids").cast("long").alias("n_tokens")
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return encode_documents(docs, model_path, verify=True).select(
        "doc_id", "ids", token_count, digest, "round_trip"
    )


def jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    groups = near_duplicates(
        read_table(spark, source_dir, "documents"), width=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents that exceed the context window."""
    docs = read_table(spark, source_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def url_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to its host's position in the link graph."""
    return classify_pages(read_table(spark, source_dir, "pages"), URL_RULES)


def top_k_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top five inner products for every fiftieth embedding, in fixed point with eight fractional bits."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors, is_query=col("vec_id") % 50 == 0, k=5)


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from model training."""
    docs = read_table(spark, source_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
