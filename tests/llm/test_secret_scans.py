"""Tests for secret scanning and redaction. All credentials are synthetic and have never been valid."""

import base64
import hashlib
import json
import random
import re
import time

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    with_conflicting_columns,
)
from tests.rows import values
from tickloom.llm import queries, secret_scans


def make_fake_secret(seed, length=24):
    return hashlib.sha256(str(seed).encode()).hexdigest()[:length]


def base_spans(text):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(spans))


def test_base_spans_match_brute_force(spark, deliver, tmp_path):
    rng = random.Random(5)
    parts = [
        *"Token api_key PASSWD secret ſecret to\u212aen = = : \" ' AKIA Z9Z9Z9Z 0123abcd 😀 é".split(),
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)] + [
        "token=secret: abcdefghijklmn"
    ]
    deliver(tmp_path / "documents.parquet", DOCUMENTS, list(enumerate(texts)))
    expected = [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(map(base_spans, texts))
    ]
    assert (
        values(
            queries.secret_findings(spark, str(tmp_path)),
            "doc_id",
            "spans",
            "base_sha256",
        )
        == expected
    )


def test_owner_count_distinguishes_examples_from_live_secrets(documents, either_join):
    shared_text = f"key {make_fake_secret(1)}"
    single_owner_text = f"key {make_fake_secret(2)}"
    rows = [
        (n, f"{shared_text} {n}", "en", owner)
        for n, owner in enumerate(["a", "b", None])
    ]
    rows += [(n, single_owner_text, "en", "a") for n in (10, 10, 11, 12, 13)] + [
        (20, "password=your_password_here", "en", "a")
    ]
    findings = secret_scans.scan_secrets(documents(rows)).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert values(findings, "doc_id", "n_owners", "n_repositories", "verdict") == [
        *((n, 3, 3, "example") for n in range(3)),
        *((n, 1, 4, "live") for n in (10, 10, 11, 12, 13)),
        (20, 1, 1, "weak"),
    ]


def test_repository_count_affects_verdict(documents):
    owners_by_case = {
        "pair": "ab",
        "forked": "ab" * 10,
        "trio": "abc",
        "leaked": "a" * 18 + "bc",
    }
    rows = [
        (make_fake_secret(name), name, owner)
        for name, owners in owners_by_case.items()
        for owner in owners
    ]
    scanned = secret_scans.scan_secrets(
        documents([(n, *row) for n, row in enumerate(rows)])
    )
    verdicts = set(values(scanned, "lang", "secrets[0].verdict"))
    assert verdicts == {
        ("pair", "live"),
        ("forked", "example"),
        ("trio", "example"),
        ("leaked", "live"),
    }


def test_redacts_keys_across_formats_and_preserves_numbers(documents):
    body = base64.encodebytes(random.Random(1).randbytes(295)).decode()
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{body[:30]}yOuR{body[34:]}-----END RSA PRIVATE KEY-----"
    cases = {
        f"use {key} here": "use [SECRET] here",
        json.dumps({"key": key}): '{"key": "[SECRET]"}',
        json.dumps(key).replace("/", "\\/"): '"[SECRET]"',
        key.replace("\n", "\nProc-Type: 4,ENCRYPTED\n\n", 1): "[SECRET]",
        f"{key[:185]} and so on": "[SECRET] and so on",
        "password=3141592653589793": "[SECRET]",
    }
    shared_text = f"3.14159265358979323846 ghp_{make_fake_secret(7, 36).upper()}"
    rows = [
        *cases,
        *((len(cases) + n, shared_text, "en", owner) for n, owner in enumerate("abc")),
    ]
    expected = [*cases.values(), *["3.14159265358979323846 [EXAMPLE]"] * 3]
    assert values(
        secret_scans.redact_secrets(documents(rows)), "doc_id", "text"
    ) == list(enumerate(expected))
    findings = (
        secret_scans.scan_secrets(documents(rows))
        .filter("doc_id = 0")
        .selectExpr("inline(secrets)")
    )
    assert values(findings, "kind", "verdict", "n_repositories") == [
        ("private_key", "live", 4)
    ]


def test_reports_additional_secret_kinds_regardless_of_verdict(documents):
    secret = make_fake_secret(3, 64).upper()
    texts = {
        "provider": f"ghp_{secret[:36]}",
        "jwt": f"eyJ{secret[:20]}.{secret[20:40]}.{secret[40:]}",
        "bearer": f"Authorization: Bearer {secret[5:35]}",
        "url_password": f"db://admin:{secret[9:25]}@host",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{secret}\n",
    }
    docs = documents(list(texts.values()))
    assert values(secret_scans.scan_secrets(docs), "doc_id", "secrets.kind") == [
        (n, [kind]) for n, kind in enumerate(texts)
    ]
    shared_docs = documents(
        [
            (n, text, "en", owner)
            for n, text in enumerate(texts.values())
            for owner in "abc"
        ]
    )
    assert values(secret_scans.scan_secrets(shared_docs), "secrets.verdict") == [
        ["example"]
    ] * 3 * len(texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(documents):
    rows = [
        (n, f"😀 {make_fake_secret(1)}.", "en", owner) for n, owner in enumerate("abc")
    ]
    rows += [
        (3, f"é token={make_fake_secret(2)}X and {make_fake_secret(4)}"),
        (4, "nothing here"),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(rows), "secrets", "key", "owner")
    redacted = secret_scans.redact_secrets(docs)
    assert redacted.columns == docs.columns and set(values(redacted, "secrets")) == {
        "mine"
    }
    expected = ["😀 [EXAMPLE]."] * 3 + ["é [SECRET] and [SECRET]", "nothing here", None]
    assert values(redacted, "doc_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize(
    "unit", ["  a: b", " ", "\\", "a-", "-----BEGIN PRIVATE KEY-----"]
)
def test_scans_adversarial_text_after_key_header_in_linear_time(unit):
    start_time = time.process_time()
    assert (
        secret_scans._find_candidates(
            "-----BEGIN PRIVATE KEY----- a: b" + unit * 50_000
        )
        == []
    )
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(documents):
    rows = [
        *EDGE_CASE_ROWS,
        (None, f"{LONG_TEXT} {make_fake_secret(6)}"),
        (12, "a" * 300_000),
    ]
    scanned = secret_scans.scan_secrets(
        with_conflicting_columns(documents(rows), "secrets", "digest")
    )
    spans = values(scanned.select(secret_scans.format_spans(col("secrets"))))
    assert spans == [""] * len(EDGE_CASE_ROWS) + [
        "hex:0:300000",
        f"hex:{len(LONG_TEXT) + 1}:{len(LONG_TEXT) + 25}",
    ]
    assert secret_scans.redact_secrets(documents([])).collect() == []
