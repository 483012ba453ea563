"""Exposes each corpus operator as a query that takes a Spark session and a directory of corpus tables.

The tables are ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark``.
"""

import os
from fractions import Fraction

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tickloom.llm import (
    bpe,
    extraction,
    jaccard,
    mixing,
    quality,
    secret_scans,
    token_counts,
    toxicity,
    urls,
)
from tickloom.llm.collocations import mine_collocations
from tickloom.llm.embedding_dedup import cluster_embeddings
from tickloom.llm.frames import read_table
from tickloom.llm.lexical_search import rank_documents

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_CONFIG = jaccard.SimilarityConfig(width=4, threshold=Fraction(85, 100))
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TRAINING_MIX = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Broadcast:
    """Broadcast the `TOKENIZER_FILE` vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.broadcast_vocabulary(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to URL similarity when no rule matches."""
    verdicts = urls.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the IDs are ``held_out``: their labels are not used for training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def close_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using `NEAR_DUPLICATE_CONFIG`."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_default_vocabulary(spark)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts and a digest for the base kinds, all spans, and counts by verdict."""

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    base_findings = F.filter(
        "secrets", lambda finding: finding["kind"].isin(*secret_scans.BASE_KINDS)
    )
    return secret_scans.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in secret_scans.BASE_KINDS),
        sha2(secret_scans.format_spans(base_findings), 256).alias("base_sha256"),
        secret_scans.format_spans(col("secrets")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in (secret_scans.LIVE, secret_scans.EXAMPLE)
        ),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed `TOKEN_LIMIT`."""
    counted = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), load_default_vocabulary(spark)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counted.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to `TRAINING_MIX`."""
    planned = mixing.plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is kept, with the counts behind the base rules and any other rules it fails."""
    verdicts = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules", "certified"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (same label, cosine similarity >= 0.98), its cluster and whether it is kept."""
    clusters = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two or three words that occur at least ten times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two parts of its weakest split, and ``n`` is the
    language's total word count.
    """
    count_cols = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "language_words AS n",
    )
    collocations = mine_collocations(read_table(spark, data_dir, "documents"))
    return collocations.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_cols, "score"
    )
