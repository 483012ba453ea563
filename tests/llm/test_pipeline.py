"""Tests for the corpus pipeline and predefined corpus queries. The credential and low-quality texts are synthetic."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS, LABELS, generate_text, with_conflicting_columns
from tests.rows import values
from tickloom.llm import queries
from tickloom.llm.frames import read_table


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def corpus_with(tmp_path, deliver):
    def write_corpus(docs, labels):
        deliver(tmp_path / "documents.parquet", DOCUMENTS, docs)
        deliver(tmp_path / "labels.parquet", LABELS, labels)
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_all_stages(spark, corpus_with, library_tokenizer):
    clean = {n: generate_text(n, 80) for n in range(200)}
    low_quality = {
        200 + n: generate_text(-n, 80).replace(" ", " | ") for n in range(1, 20)
    } | {220: "too short"}
    duplicates = {300: clean[0], 301: clean[1] + " too"}
    texts = (
        clean
        | low_quality
        | duplicates
        | {400: f"{generate_text(400)} token={sha256('made up')}"}
    )
    labels = [(n, int(n < 200)) for n in range(210)]
    rows = corpus_pipeline.run(
        spark,
        corpus_with([(n, text, "en", "web") for n, text in texts.items()], labels),
    ).collect()

    assert {
        row.doc_id: library_tokenizer.decode(row.token_ids) for row in rows
    } == clean | {400: f"{generate_text(400)} [SECRET]"}
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2} and len(
        rows
    ) == pytest.approx(1.5 * 201, abs=1)
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(
    spark, odd_documents, corpus_with, name, stage
):
    docs = with_conflicting_columns(
        odd_documents,
        "kept",
        "key",
        "root",
        "secrets",
        "size",
        "copies",
        "token_ids",
        "n_tokens",
    )
    result = stage(spark, docs, corpus_with([], []))
    assert result.collect() and (
        result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
    )


def test_handles_empty_corpus(spark, corpus_with):
    assert corpus_pipeline.run(spark, corpus_with([], [])).collect() == []


def test_token_queries_match_reference_tokenizer(spark, data_root, library_tokenizer):
    sf_dir = f"{data_root}/sf0.001"
    encoded = [
        (n, text, library_tokenizer.encode(text).ids)
        for n, text in values(read_table(spark, sf_dir, "documents"), "doc_id", "text")
    ]
    digests = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for n, text, ids in encoded
    ]
    assert values(queries.token_digests(spark, sf_dir)) == digests
    counts = [
        (n, len(text.encode()), len(ids), len(ids) > 512) for n, text, ids in encoded
    ]
    assert values(queries.document_token_counts(spark, sf_dir)) == counts


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.url_verdicts, "pages"),
        (queries.page_texts, "pages"),
        (queries.close_copy_classes, "documents"),
        (queries.secret_findings, "documents"),
        (queries.training_mix, "documents"),
    ],
)
def test_queries_return_one_row_per_input_row(spark, data_root, query, table):
    sf_dir = f"{data_root}/sf0.001"
    result = query(spark, sf_dir)
    assert values(result, result.columns[0]) == values(
        read_table(spark, sf_dir, table), result.columns[0]
    )
