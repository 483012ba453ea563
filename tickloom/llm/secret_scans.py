"""Detects credentials in texts and classifies them as copied examples or live by their distribution in the corpus.

A value found across many owners and repositories comes from documentation or a template. One that looks random and
is concentrated in a single owner's repositories, however many, is probably that owner's real credential. Only
digests of the values are ever shuffled.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.columns import (
    apply_in_batches,
    text_digest,
    text_or_empty,
    temp_column_name,
)
from tickloom.llm.frames import sparse_join
from tickloom.session import materialize

LIVE, EXAMPLE, WEAK = "live", "example", "weak"
# Minimum entropy, in bits per character, for a value to be considered live.
MIN_ENTROPY = 2.75


class Detector(NamedTuple):
    """A credential pattern. A match is a candidate if capture group ``value`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 0


# Private key patterns: line separators (literal or escaped in a string), the BEGIN/END marker, and a header line.
_KEY_WHITESPACE = r"(?:[\x09-\x0D ]|\\{1,2}[nr])"
_KEY_MARKER = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADER = "[A-Za-z-]{1,20}: [A-Za-z0-9 .,-]{0,80}[A-Za-z0-9]"

# Credential formats. The patterns behave the same in Python and in RE2, which is used to prefilter the texts.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
    Detector(
        "provider",
        r"\b(?:AIza|gh[oprsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abprs]-)[A-Za-z0-9_-]{20,}",
    ),
    Detector(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}(?:\.[A-Za-z0-9_-]{8,}){0,2}", min_length=40
    ),
    Detector("bearer", r"\bBearer ([A-Za-z0-9+/_.=-]{20,})", value=1),
    Detector(
        "url_password", r"://[A-Za-z0-9_.%-]+:([A-Za-z0-9_.%+=!$*~-]{8,})@", value=1
    ),
    Detector(
        "private_key",
        rf"-----BEGIN {_KEY_MARKER}(?:{_KEY_WHITESPACE}+{_KEY_HEADER}){{0,4}}"
        rf"((?:{_KEY_WHITESPACE}*(?:[A-Za-z0-9+=]|\\?/){{16,}})+)(?:[^-]{{0,40}}-----END {_KEY_MARKER})?",
        value=1,
        min_length=64,
    ),
)
BASE_KINDS = ("assign", "access", "hex")

# Common placeholders for credentials.
_PLACEHOLDER = re.compile(
    r"(?i)changeme|dummy|example|placeholder|redacted|sample|your|xxxx|1234567|abcdefg"
)
# Placeholders must cover at least this fraction of a value, since a long random value can contain some by chance.
_PLACEHOLDER_RATIO = 1 / 6
_NUMBER = re.compile("[0-9]+(?:e[0-9]{0,3})?")
_ANY_CANDIDATE = "|".join(detector.pattern for detector in DETECTORS)
_CANDIDATES = "array<struct<start: long, rank: int, end: long, kind: string, digest: binary, looks_random: boolean>>"


@dataclass(frozen=True)
class OwnershipConfig:
    """The ownership columns, and the thresholds for classifying a value as a widely copied example.

    An example must appear under at least ``example_owners`` owners, or in ``example_repositories`` repositories
    besides those of its main owner. The main owner must also account for less than ``own_share`` of its repositories;
    otherwise the other occurrences are treated as leaks. All rows with a null owner count as one owner, and an
    owner's null repositories count as one repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 10
    own_share: float = 0.9


def scan_secrets(
    docs: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Add or replace ``secrets``: all candidates in the full ``text``, ordered by start and then by detector.

    A finding has ``kind``, the match's ``start`` and ``end`` (code points, end exclusive), the ``n_owners`` and
    ``n_repositories`` that contain its value, and a ``verdict``: `EXAMPLE` if widely copied, else `LIVE` if it looks
    random, else `WEAK`. The output has one row per input row, so empty input returns no rows. Duplicate rows do not
    inflate the counts. Null and empty texts have no findings.
    """
    scanned = docs.select(
        text_digest("text").alias("key"),
        xxhash64(config.owner).alias("owner"),
        xxhash64(config.repository).alias("repository"),
        apply_in_batches(text_or_empty("text"), _CANDIDATES, _scan).alias("candidates"),
    )
    candidates = materialize(
        scanned.select("key", "owner", "repository", inline("candidates"))
    )
    per_owner = candidates.groupBy("digest", "owner").agg(
        count_distinct("repository").alias("repositories")
    )
    per_digest = per_owner.groupBy("digest").agg(
        count("*").alias("n_owners"),
        F.sum("repositories").alias("n_repositories"),
        F.max("repositories").alias("own"),
    )

    is_widespread = col("n_owners") >= config.example_owners
    is_widespread |= col("n_repositories") - col("own") >= config.example_repositories
    is_example = is_widespread & (col("own") < config.own_share * col("n_repositories"))
    findings = (
        candidates.drop("owner", "repository")
        .distinct()
        .join(materialize(per_digest), "digest")
    )
    findings = findings.withColumn(
        "verdict",
        when(is_example, EXAMPLE).when(col("looks_random"), LIVE).otherwise(WEAK),
    )
    finding = struct(
        "start", "rank", "end", "kind", "n_owners", "n_repositories", "verdict"
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("rank")
    )

    findings_col = temp_column_name()
    per_text = findings.groupBy("key").agg(sorted_findings.alias(findings_col))
    joined = sparse_join(
        docs,
        per_text,
        {"key": text_digest("text")},
        "left",
        weight=f"size({findings_col})",
    )
    return joined.withColumn("secrets", coalesce(findings_col, array())).drop(
        findings_col
    )


def redact_secrets(
    docs: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Mask every `scan_secrets` finding in ``text``, keeping the same rows and columns.

    Overlapping findings share one mask: ``[SECRET]``, or ``[EXAMPLE]`` if all of them are widely copied. A long
    decimal number is only masked if it is assigned as a credential. Texts without findings, including nulls, are
    unchanged.
    """
    row_col = temp_column_name()
    packed = docs.select(
        struct("*").alias(row_col),
        *dict.fromkeys(["text", config.owner, config.repository]),
    )
    to_mask = when(
        size("secrets") > 0, struct(text_or_empty("text").alias("text"), "secrets")
    )
    masked = apply_in_batches(
        to_mask,
        "string",
        lambda rows: [row and _mask_secrets(**row) for row in rows.to_pylist()],
    )
    redacted = scan_secrets(packed, config).withColumn("text", coalesce(masked, "text"))
    return redacted.select(
        col(row_col).withField("text", col("text")).alias(row_col)
    ).select(f"{row_col}.*")


def format_spans(secrets: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` spans."""
    return array_join(
        transform(secrets, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
        ",",
    )


def looks_random(value: str) -> bool:
    """Return whether a value contains both letters and digits, meets `MIN_ENTROPY` and is not a placeholder."""
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    has_letters_and_digits = any(map(str.isalpha, value)) and any(
        map(str.isdigit, value)
    )
    is_placeholder = sum(
        map(len, _PLACEHOLDER.findall(value))
    ) >= _PLACEHOLDER_RATIO * len(value)
    return has_letters_and_digits and entropy >= MIN_ENTROPY and not is_placeholder


def _scan(texts: pa.Array) -> list[list[tuple]]:
    match_flags = pc.match_substring_regex(texts, _ANY_CANDIDATE).to_pylist()
    return [
        _find_candidates(texts[i].as_py()) if has_match else []
        for i, has_match in enumerate(match_flags)
    ]


def _find_candidates(text: str) -> list[tuple]:
    return [
        (
            match.start(),
            rank,
            match.end(),
            detector.kind,
            hashlib.sha256(value.encode()).digest(),
            looks_random(value),
        )
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(value := re.sub(rf"{_KEY_WHITESPACE}|\\", "", match[detector.value]))
        >= detector.min_length
    ]


def _mask_secrets(text: str, secrets: list[dict]) -> str:
    parts, position = [], 0
    for finding in secrets:
        if _NUMBER.fullmatch(text, finding["start"], finding["end"]):
            continue
        if finding["start"] >= position:
            parts += [text[position : finding["start"]], "[EXAMPLE]"]
        if finding["verdict"] != EXAMPLE:
            parts[-1] = "[SECRET]"
        position = max(position, finding["end"])
    return "".join([*parts, text[position:]])
