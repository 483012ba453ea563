"""Turn raw documents into training tokens: filter, deduplicate, mask secrets, mix and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages process texts without truncation and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tickloom.llm import bpe, jaccard, mixing, quality, secret_scans
from tickloom.llm.columns import text_or_empty
from tickloom.llm.frames import read_table
from tickloom.llm.queries import TRAINING_MIX, load_default_vocabulary
from tickloom.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Thresholds are validated against the ``labels`` table in ``sf_dir``. Signals are computed on the full text, and a
    signal equal to its threshold passes. Duplicate rows are kept or dropped together, extra columns are preserved
    regardless of name, and empty input yields empty output.
    """
    return quality.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Full texts are compared. Rows with null or blank text are always kept; other duplicate rows are reduced to one.
    Extra columns are preserved regardless of name, and empty input yields empty output.
    """
    return jaccard.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every text and recompute ``n_chars``. No rows are dropped, and null texts stay null.

    Full texts are scanned. Duplicate rows are masked identically and do not inflate a secret's owner count. Extra
    columns are preserved regardless of name, and empty input yields empty output.
    """
    return secret_scans.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source meets its target in the training mix.

    Null is treated as its own source. Documents are weighted by word count, so null and empty texts have zero weight.
    Duplicate rows count separately, extra columns are preserved regardless of name, and empty input yields empty
    output.
    """
    return mixing.mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to the original text.

    Full texts are encoded, null or empty texts produce no tokens, and duplicate rows are preserved. The only input
    columns kept are ``doc_id``, ``lang`` and ``source``. Empty input yields empty output.
    """
    decoded = bpe.round_trip(docs, load_default_vocabulary(spark))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    round_trip = (col("decoded") == text_or_empty("text")).alias("round_trip")
    return decoded.select("doc_id", "lang", "source", n_tokens, "token_ids", round_trip)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
