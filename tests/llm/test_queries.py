"""Tests for the LLM jobs and the corpus pipeline on generated and empty tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.catalog import get_reference_sql
from martwright.llm import queries
from martwright.llm.frames import store
from tests.llm.test_pii import find_seed_spans
from tests.support import assert_same_rows

TABLES = ("documents", "pages", "embeddings")
JOBS_WITH_SQL = (
    queries.exact_dedup,
    queries.substring_dedup,
    queries.jaccard_join,
    queries.top_k_search,
)
JOBS_WITHOUT_SQL = (
    queries.source_mix,
    queries.personal_data,
    queries.token_counts,
    queries.url_filter,
    queries.language_id,
)


@pytest.fixture(scope="module")
def docs(usual_source):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{usual_source}/documents.parquet").to_pylist()
    }


def run_sql(job, **tables):
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    return connection.sql(get_reference_sql(job))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, usual_source, job):
    expected = run_sql(
        job,
        **{name: pq.read_table(f"{usual_source}/{name}.parquet") for name in TABLES},
    )

    result = job(spark, usual_source)

    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "job", [*JOBS_WITH_SQL, *JOBS_WITHOUT_SQL, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, usual_source, tmp_path, job):
    for name in TABLES:
        filename = f"{name}.parquet"
        pq.write_table(
            pq.read_schema(Path(usual_source, filename)).empty_table(),
            tmp_path / filename,
        )

    assert job(spark, str(tmp_path)).collect() == []


def test_source_mix_samples_150_percent_of_corpus(spark, usual_source, docs):
    plan = queries.source_mix(spark, usual_source).collect()

    targets = {docs[row.doc_id]["source"]: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = [row for row in plan if docs[row.doc_id]["source"] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_personal_data_reports_seed_spans_and_none_for_clean_documents(
    spark, usual_source, docs
):
    for row in queries.personal_data(spark, usual_source).collect():
        spans = find_seed_spans(docs[row.doc_id]["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_token_counts_match_reference_tokenizer(spark, usual_source, docs):
    reference = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
    )
    counts = [
        (doc_id, len(row["text"].encode()), len(reference.encode(row["text"])))
        for doc_id, row in docs.items()
    ]

    assert_same_rows(
        queries.token_counts(spark, usual_source).collect(),
        [(*row, row[2] > 1024) for row in counts],
    )


def test_language_id_is_accurate_on_held_out_documents(spark, usual_source, docs):
    held_out = [
        row
        for row in queries.language_id(spark, usual_source).collect()
        if row.held_out
    ]

    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in held_out
    ) >= 0.97 * len(held_out)


def test_each_pipeline_stage_produces_expected_output(spark, usual_source, docs):
    stage_dfs = [queries.read_table(spark, usual_source, "documents")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(store(stage(spark, stage_dfs[-1], usual_source)))
    lang_identified, deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[1:5]
    )

    assert len(lang_identified) >= 0.97 * len(docs)
    assert set(deduped) == set(
        {docs[doc_id]["text"]: doc_id for doc_id in sorted(lang_identified)}.values()
    )
    assert set(mixed) <= set(near_deduped) < set(deduped) and set(mixed.values()) == {
        1,
        2,
    }
    reference = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (doc_id, reference.encode(docs[doc_id]["text"]), True)
        for doc_id in mixed.elements()
    ]
    assert_same_rows(
        stage_dfs[-1].select("doc_id", "ids", "round_trip").collect(), expected
    )
