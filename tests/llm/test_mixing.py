"""Tests for source mixing with hash-threshold sampling."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.rows import values
from tickloom.llm.mixing import MixConfig, mix_sources, plan_mix


def make_doc(doc_id, n_words, source):
    return doc_id, "w " * n_words, "en", source


def test_redistributes_budget_from_capped_sources(documents):
    # Of 1500 words, B (weight 5) is capped at 100 and a (2) at 600, leaving 800 for é (1) and null (5).
    sizes = {"B": 50, "a": 300, "é": 500, None: 150}
    docs = documents(
        [make_doc(n, size, source) for n, (source, size) in enumerate(sizes.items())]
    )
    plan = plan_mix(docs, MixConfig((5, 2, 1), budget=1.5, max_epochs=2))
    assert dict(values(plan, "source", "target")) == pytest.approx(
        {"B": 100, "a": 600, "é": 500, None: 300}
    )


def test_sampling_matches_sorting_by_hash(documents, either_join):
    rng = random.Random(2)
    docs = documents(
        [make_doc(n, rng.randrange(30), rng.choice("aaaabc")) for n in range(30_000)]
    )
    plan = plan_mix(
        docs, MixConfig({"a": 2, "b": 1, "c": 0.3}, budget=0.9, max_epochs=2)
    )
    plan_pdf = plan.withColumn(
        "hash", shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4)
    ).toPandas()
    for _, source_pdf in (
        plan_pdf[plan_pdf["size"] > 0].sort_values("hash").groupby("source")
    ):
        epochs, remainder = divmod(
            source_pdf["target"].iloc[0], source_pdf["size"].sum()
        )
        cumulative_sizes = [0, *accumulate(source_pdf["size"])]
        n_sampled = min(
            range(len(cumulative_sizes)),
            key=lambda count: abs(cumulative_sizes[count] - remainder),
        )
        assert source_pdf["copies"].tolist() == [
            epochs + (i < n_sampled) for i in range(len(source_pdf))
        ]
    assert plan_pdf["taken"].sum() == pytest.approx(
        0.9 * plan_pdf["size"].sum(), abs=45
    )


def test_smaller_budget_yields_subset_of_larger_regardless_of_partitioning(documents):
    docs = with_conflicting_columns(
        documents([make_doc(n, 1 + n % 9, "abc"[n % 3]) for n in range(600)]),
        "size",
        "copies",
        "hash",
    )
    small, large = (
        mix_sources(
            docs.repartition(n), MixConfig({"a": 3, "b": 1}, n / 4, max_epochs=3)
        )
        for n in (1, 4)
    )
    assert large.columns == docs.columns and values(
        large.select("source", "size").distinct()
    ) == [
        ("a", "mine"),
        ("b", "mine"),
    ]
    assert Counter(values(small, "doc_id")) < Counter(values(large, "doc_id"))


def test_many_sources_are_ranked_in_slices(documents, tiny_slices):
    docs = documents([make_doc(n, 10, f"s{n:03}") for n in range(300)])
    targets = values(
        plan_mix(docs, MixConfig((5, 2, 1), budget=1.5, max_epochs=2)),
        "doc_id",
        "target",
    )
    assert [target for _, target in targets] == pytest.approx(
        [20, 50 / 3, 25 / 3] * 100
    )


def test_handles_edge_case_rows(documents):
    config = MixConfig((5, 2, 1), budget=1.5, max_epochs=2)
    plan = plan_mix(
        with_conflicting_columns(
            documents([*EDGE_CASE_ROWS, (11, "", "en", "blank")]),
            "size",
            "target",
            "weight",
        ),
        config,
    )
    assert values(
        plan, "taken BETWEEN 0 AND 2 * size AND target <= 2 * source_size"
    ) == [True] * (len(EDGE_CASE_ROWS) + 1)
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
    assert (
        mix_sources(documents([]), config).collect()
        == mix_sources(documents([None, ""]), config).collect()
        == []
    )
