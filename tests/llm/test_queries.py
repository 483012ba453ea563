"""Tests comparing the built-in corpus queries with reference SQL. Edge-case rows and credentials are synthetic."""

import os
import subprocess
import sys

import duckdb
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    EDGE_CASE_ROWS,
    PAGES,
    generate_text,
)
from tickloom.llm import cross_checks, queries

EDGE_CASE_TEXTS = [
    generate_text(2).upper() + " more",
    f"{generate_text(4, 9)}\n\n \n{generate_text(4, 9)}\n{generate_text(5, 30)} #1 <b>",
    f"😀 API_KEY = '{'0f' * 10}' token:short AKIA{'Z9' * 7} AKIA{'Z' * 13}",
    "two words",
    "Two\twords",
]
EDGE_CASE_URLS = [
    None,
    "example.org/es/1",
    "https://WWW.Example.ORG/es/1?next=http://shop.com/de/",
    "http://myexample.org/en/12#top",
    "http://example.org?path=/es/",
    "ftp://com/fr/é",
]


@pytest.fixture(params=["given", "awkward"])
def folder(request, data_root, tmp_path, deliver):
    if request.param == "given":
        return f"{data_root}/sf0.01"
    extra_rows = [
        (20 + i, text, "en", f"site {i % 3}") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    deliver(tmp_path / "documents.parquet", DOCUMENTS, EDGE_CASE_ROWS + extra_rows)
    deliver(
        tmp_path / "labels.parquet", LABELS, [(None, 1, 0), (5, None, None), (8, 1, 0)]
    )
    deliver(
        tmp_path / "pages.parquet",
        PAGES,
        [(i, url, "") for i, url in enumerate(EDGE_CASE_URLS)],
    )
    vectors = [
        [1, 2],
        [1, 2],
        [1, 2.5],
        [1, 4],
        [2, 1],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [1, 2, 0],
        None,
    ]
    deliver(
        tmp_path / "embeddings.parquet",
        EMBEDDINGS,
        [(i, vector, 1) for i, vector in enumerate(vectors)],
    )
    deliver(
        tmp_path / "benchmark.parquet",
        BENCHMARK,
        list(enumerate([None, *EDGE_CASE_TEXTS])),
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(queries.url_verdicts, cross_checks.URL_RULES_SQL, id="urls"),
        pytest.param(
            queries.close_copy_classes,
            cross_checks.NEAR_DUPLICATE_CLUSTERS_SQL,
            id="copies",
        ),
        pytest.param(
            queries.secret_findings, cross_checks.SECRET_COUNTS_SQL, id="secrets"
        ),
        pytest.param(queries.training_mix, cross_checks.MIX_TARGETS_SQL, id="mix"),
        pytest.param(
            queries.quality_verdicts, cross_checks.QUALITY_COUNTS_SQL, id="quality"
        ),
        pytest.param(
            queries.embedding_duplicates,
            cross_checks.EMBEDDING_CLUSTERS_SQL,
            id="embeddings",
        ),
        pytest.param(
            queries.benchmark_matches, cross_checks.BENCHMARK_MATCHES_SQL, id="search"
        ),
        pytest.param(
            queries.top_collocations,
            cross_checks.TOP_COLLOCATIONS_SQL,
            id="collocations",
        ),
    ],
)
def test_query_columns_match_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = pa.table(connection.sql(sql))
    assert_same_rows(
        query(spark, folder).toArrow().select(expected.column_names), expected
    )


def test_queries_run_without_package_installed_on_workers(
    pytestconfig, data_root, tmp_path
):
    script = f"""
import sys
sys.path.append({str(pytestconfig.rootpath)!r})
from tickloom.llm import queries
from tickloom.session import build_session
spark = build_session("local[2]", {{"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"}})
for query in (queries.embedding_duplicates, queries.benchmark_matches, queries.top_collocations):
    assert query(spark, {os.path.abspath(data_root)!r} + "/sf0.001").collect()
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )
