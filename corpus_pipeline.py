"""Convert raw documents to token ids: language filtering, exact and near deduplication, mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the source directory. All stages
except the last preserve the input columns. See the underlying operators for how each stage handles
nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.exact_dedup import drop_exact_duplicates
from martwright.llm.frames import store
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.language_id import filter_by_language, train_language_model
from martwright.llm.mixing import (
    plan_mix,
    assign_schedules_round_robin,
    build_training_order,
)
from martwright.llm.queries import (
    CURRICULUM,
    MAX_EPOCHS,
    MIX_VOLUME,
    PIECE_MODEL,
    encode_and_verify,
    read_table,
    get_tokenizer_path,
)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` column and drop documents that clearly match no known language."""
    return filter_by_language(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each repeated as many times as the curriculum samples it."""
    plan = plan_mix(
        docs, assign_schedules_round_robin(docs, CURRICULUM), MIX_VOLUME, MAX_EPOCHS
    )
    return build_training_order(plan).select("fields.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and verify that the token ids decode to the original text."""
    return encode_and_verify(docs, get_tokenizer_path(PIECE_MODEL))


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
