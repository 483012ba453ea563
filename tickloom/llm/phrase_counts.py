"""Exact counts of all frequent phrases, using dynamic itemset counting.

The corpus is split into shards that are scanned in a cycle, one per step. Words are counted from the first step. A
longer phrase becomes active in the step after both its subphrases (without the first word and without the last) have
reached the threshold, so phrases of all lengths are counted concurrently. It stays active for one full cycle. Then
its count is final, and its counter is dropped unless it is frequent.

Scans look up when a phrase reached the threshold in a bounded-size Bloom filter, whose cells store the step at which
they were first set. A cell never changes after that, so a collision can start a phrase's cycle early or
unnecessarily, but cannot lengthen or shorten it: counts are exact even if the filter is saturated.

Counters far outnumber documents. They are pre-aggregated before each shuffle, serialized into compressed packs and
hash-partitioned into buckets whose number grows with the corpus. A counter's name is its encoded language followed
by its phrase.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    pmod,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.columns import text_or_empty
from tickloom.llm.frames import write_large_rows
from tickloom.llm.word_arrays import (
    encode_lines,
    split_batches_by_size,
    decode_lines,
    join_words,
    mix_hashes,
    split_words,
    word_hashes,
)
from tickloom.session import new_scratch_path

UNKNOWN_LANGUAGE = "und"
# Phrases never span these characters. Words within a phrase are separated by spaces and tabs.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# Number of bytes of texts or packs that a task processes at a time.
PART_BYTES = 1 << 22

_BUCKETS_PER_TASK = 4
_NEVER_DUE = 255
# A pack holds the counters of one bucket whose cycles end at step ``due``.
_PACK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "due": pa.int64(),
        "names": pa.binary(),
        "counts": pa.binary(),
    }
)
# Each result row holds a pack that is still being counted, a frequent phrase, or the filter cells set in the step.
_STEP_RESULT_SCHEMA = pa.schema(
    [
        *_PACK_SCHEMA,
        ("name", pa.string()),
        ("count", pa.int64()),
        ("cells", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class PhraseCountConfig:
    """``min_count`` and ``max_words`` define the frequent phrases. The other fields only affect performance.

    There is one bucket per ``bucket_bytes`` of text. A task writes packs for at most ``fan_out`` buckets, and further
    shuffles route them to their final buckets. The Bloom filter has up to ``filter_cells`` cells of one byte each.
    """

    min_count: int = 10
    max_words: int = 3
    shards: int = 3
    bucket_bytes: int = 1 << 23
    fan_out: int = 1 << 12
    filter_cells: int = 1 << 26

    def __post_init__(self):
        if (
            min(
                self.min_count,
                self.max_words,
                self.shards,
                self.bucket_bytes,
                self.fan_out - 1,
            )
            < 1
        ):
            raise ValueError(
                "fan_out must be at least 2, and the other settings at least 1"
            )
        if (
            self.max_words * self.shards >= _NEVER_DUE
            or not 1 <= self.filter_cells <= 2**31
        ):
            raise ValueError(
                f"max_words times shards must be under {_NEVER_DUE}, and filter_cells from 1 to 2^31"
            )


def find_frequent_phrases(
    docs: DataFrame, config: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return (``lang``, ``phrase``, ``n_words``, ``count``) for all frequent phrases in the full ``text`` per ``lang``.

    A-Z is lowercased, and a phrase's words are joined by a single space. Overlapping occurrences and those in
    duplicate rows are all counted. The empty phrase holds its language's total word count. A null language becomes
    `UNKNOWN_LANGUAGE`, null and empty texts have no words, and other columns are ignored. Empty input returns no rows.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(docs.sparkSession)
    shards, n_bytes = _write_shards(docs, config.shards, f"{scratch_dir}/shards")
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_bytes // config.bucket_bytes + 1, n_tasks)
    n_tasks = max(n_tasks, n_buckets // _BUCKETS_PER_TASK)
    bloom = np.full(
        min(n_bytes // 32 + 1024, config.filter_cells), _NEVER_DUE, np.uint8
    )
    step = 0
    last_step = config.shards - 1
    pending_packs = None
    while step <= last_step:
        bloom_broadcast = spark.sparkContext.broadcast(bloom)
        packs = _scan(
            shards.where(f"shard = {step % config.shards}"),
            step,
            bloom_broadcast,
            n_buckets,
            config,
        )
        packs = packs if pending_packs is None else packs.unionByName(pending_packs)
        aggregated = _aggregate_packs(
            packs.repartition(n_tasks, "bucket"), step, bloom_broadcast, config
        )
        step_results = write_large_rows(aggregated, f"{scratch_dir}/steps/step={step}")
        bloom_broadcast.unpersist()
        pending_packs = step_results.where("names IS NOT NULL").select(
            *_PACK_SCHEMA.names
        )
        if (newly_set := _collect_filter_cells(step_results, len(bloom))).any():
            bloom = np.where(newly_set, np.uint8(step), bloom)
            last_step = step + config.shards
        step += 1
    final_counts = (
        spark.read.schema(step_results.schema)
        .parquet(f"{scratch_dir}/steps")
        .where("name IS NOT NULL")
    )
    return final_counts.withColumn("words", split("name", " ")).selectExpr(
        "string(unhex(substring(words[0], 2))) AS lang",
        "substring(name, length(words[0]) + 2) AS phrase",
        "size(words) - 1 AS n_words",
        "count",
    )


def count_active_phrases(
    languages: pa.Array,
    texts: pa.Array,
    step: int,
    bloom: np.ndarray,
    config: PhraseCountConfig,
) -> Iterator[pa.Table]:
    """Yield a table per phrase length with the ``name``, ``count``, ``due`` step and ``hash`` of each active phrase."""
    words = split_words(texts, b"\t", PHRASE_DELIMITERS)
    languages = languages.cast(pa.large_binary()).dictionary_encode()
    codes, vocabulary = words.encoded()
    lang_ids = languages.indices.to_numpy()[words.texts]
    token_hashes = word_hashes(vocabulary)[codes]
    hashes, start_steps = word_hashes(languages.dictionary)[lang_ids], np.zeros(
        len(codes), np.int16
    )
    for length in range(config.max_words + 1):
        if length > 1:
            frequent_at = np.maximum(
                *(bloom[cells] for cells in _filter_cell_indices(hashes, len(bloom)))
            )
            same_segment = words.pieces[: 1 - length] == words.pieces[length - 1 :]
            start_steps = (
                np.where(
                    same_segment,
                    np.maximum(frequent_at[:-1], frequent_at[1:]),
                    _NEVER_DUE,
                ).astype(np.int16)
                + 1
            )
        if length > 0:
            hashes = _extend_hashes(
                hashes[: len(start_steps)], token_hashes[length - 1 :]
            )
        active = np.flatnonzero(
            (start_steps <= step) & (step < start_steps + config.shards)
        )
        keys = {
            "language": lang_ids[active],
            **{str(offset): codes[active + offset] for offset in range(length)},
        }
        groups = pa.table({**keys, "at": active}).group_by(
            list(keys), use_threads=False
        )
        counts = groups.aggregate([("at", "min"), ("at", "count")])
        starts = counts["at_min"].to_numpy()
        name_parts = [
            languages.dictionary.take(lang_ids[starts]),
            *(vocabulary.take(codes[starts + n]) for n in range(length)),
        ]
        due = start_steps[starts].astype(np.int64) + config.shards - 1
        yield pa.table(
            {
                "name": join_words(name_parts),
                "count": counts["at_count"],
                "due": due,
                "hash": hashes[starts],
            }
        )


def _extend_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    return mix_hashes(hashes * np.uint64(3) + next_word_hashes)


def _hash_counter_names(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each counter's hash, as computed by `count_active_phrases`, and the number of words in its phrase."""
    words = split_words(names)
    codes, vocabulary = words.encoded()
    token_hashes = word_hashes(vocabulary)[codes]
    sizes = np.bincount(words.texts)
    starts = sizes.cumsum() - sizes
    hashes = token_hashes[starts]
    for offset in range(1, sizes.max(initial=0)):
        has_next = sizes > offset
        hashes[has_next] = _extend_hashes(
            hashes[has_next], token_hashes[starts[has_next] + offset]
        )
    return hashes, sizes - 1


def _filter_cell_indices(hashes: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Map each 32-bit half of a hash to a Bloom filter cell index."""
    return [
        (half * np.uint64(n_cells) >> 32).view(np.int64)
        for half in (hashes >> 32, hashes & 0xFFFFFFFF)
    ]


def _write_shards(docs: DataFrame, n_shards: int, path: str) -> tuple[DataFrame, int]:
    """Write the texts partitioned by shard so each step reads only its own. Return them and their size in bytes."""
    language = concat(
        lit("_"),
        lower(F.hex(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))),
    )
    texts = docs.select(language.alias("language"), text_or_empty("text").alias("text"))
    metrics = Observation()
    sharded = texts.withColumn("shard", pmod(xxhash64("text"), n_shards))
    sharded.observe(metrics, F.sum(octet_length("text")).alias("bytes")).write.parquet(
        path, None, "shard", "zstd"
    )
    return (
        docs.sparkSession.read.schema(sharded.schema).parquet(path),
        metrics.get.get("bytes") or 0,
    )


def _scan(
    shard: DataFrame,
    step: int,
    bloom: Broadcast,
    n_buckets: int,
    config: PhraseCountConfig,
) -> DataFrame:
    """Count a shard's active phrases into packs. Until the last rebucketing, a ``bucket`` spans ``stride`` buckets."""

    def count_phrases(
        batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", PART_BYTES):
            counters = count_active_phrases(
                batch["language"], batch["text"], step, bloom.value, config
            )
            yield _packed(pa.concat_tables(counters), n_buckets, stride)

    def rebucket_packs(
        batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "names", PART_BYTES):
            counters = _sum_counts([_decompress_packs(batch)])
            hashes, _ = _hash_counter_names(counters["name"].combine_chunks())
            yield _packed(
                counters.append_column("hash", pa.array(hashes)), n_buckets, stride
            )

    strides = [1]
    schema = from_arrow_schema(_PACK_SCHEMA)
    while strides[0] * config.fan_out < n_buckets:
        strides.insert(0, strides[0] * config.fan_out)
    packs = shard.select("language", "text").mapInArrow(
        partial(count_phrases, stride=strides[0]), schema
    )
    for stride in strides[1:]:
        rebalanced = packs.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        packs = rebalanced.mapInArrow(partial(rebucket_packs, stride=stride), schema)
    return packs


def _aggregate_packs(
    packs: DataFrame, step: int, bloom: Broadcast, config: PhraseCountConfig
) -> DataFrame:
    """Aggregate a step's new and pending packs into `_STEP_RESULT_SCHEMA` rows."""

    def aggregate_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket, due = (value.as_py() for value in key)
        totals = []
        for batch in split_batches_by_size(batches, "names", PART_BYTES):
            totals = [_sum_counts([*totals, _decompress_packs(batch)])]
        counters = totals[0]
        frequent = counters.filter(
            pc.greater_equal(counters["count"], config.min_count)
        )
        hashes, n_words = _hash_counter_names(frequent["name"].combine_chunks())
        cells = np.concatenate(
            _filter_cell_indices(
                hashes[(n_words > 0) & (n_words < config.max_words)], len(bloom.value)
            )
        )
        yield _make_result_batch(cells=[cells[bloom.value[cells] == _NEVER_DUE]])
        if due == step:
            yield _make_result_batch(
                name=frequent["name"].combine_chunks(),
                count=frequent["count"].combine_chunks(),
            )
        else:
            yield _make_result_batch(
                bucket=[bucket], due=[due], **_compress_packs(counters, [0])
            )

    return packs.groupBy("bucket", "due").applyInArrow(
        aggregate_group, from_arrow_schema(_STEP_RESULT_SCHEMA)
    )


def _make_result_batch(**columns) -> pa.RecordBatch:
    """Build a `_STEP_RESULT_SCHEMA` batch from the given columns, filling the others with nulls."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _STEP_RESULT_SCHEMA.names}
    ).cast(_STEP_RESULT_SCHEMA)


def _collect_filter_cells(step_results: DataFrame, n_cells: int) -> np.ndarray:
    """Return a boolean mask of the Bloom filter cells set in a step. Collects at most one row per 64 cells."""
    cells = step_results.select(explode("cells").alias("cell"))
    bitmap = cells.groupBy(expr("cell div 64 AS word")).agg(
        expr("bit_or(shiftleft(1L, int(cell % 64))) AS bits")
    )
    bitmap = bitmap.toArrow()
    words = np.zeros(n_cells // 64 + 1, "<i8")
    words[bitmap["word"].to_numpy()] = bitmap["bits"].to_numpy()
    return np.unpackbits(words.view(np.uint8), count=n_cells, bitorder="little").view(
        bool
    )


def _packed(counters: pa.Table, n_buckets: int, stride: int) -> pa.RecordBatch:
    buckets = (counters["hash"].to_numpy() % np.uint64(n_buckets)).view(
        np.int64
    ) // stride
    keys = pa.array(
        buckets * _NEVER_DUE + counters["due"].to_numpy()
    ).dictionary_encode()
    pack_ids = keys.indices.to_numpy().astype(np.min_scalar_type(len(keys.dictionary)))
    sizes, (buckets, due_steps) = np.bincount(pack_ids), np.divmod(
        keys.dictionary.to_numpy(), _NEVER_DUE
    )
    ordered = counters.select(["name", "count"]).take(
        np.argsort(pack_ids, kind="stable")
    )
    return pa.record_batch(
        {
            "bucket": buckets,
            "due": due_steps,
            **_compress_packs(ordered, sizes.cumsum() - sizes),
        },
        _PACK_SCHEMA,
    )


def _compress_packs(
    counters: pa.Table, starts: Iterable[int]
) -> dict[str, list[bytes]]:
    """Split the counters into packs at the row offsets ``starts`` and compress each pack's ``names`` and ``counts``."""
    (lines, offsets), counts = encode_lines(
        counters["name"].combine_chunks()
    ), counters["count"].to_numpy().astype("<i8")
    compress = zstandard.ZstdCompressor(level=1).compress
    ranges = list(pairwise([*starts, len(counters)]))
    return {
        "names": [
            compress(lines[offsets[start] : offsets[end]]) for start, end in ranges
        ],
        "counts": [compress(counts[start:end]) for start, end in ranges],
    }


def _decompress_packs(packs: pa.RecordBatch) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    names = decode_lines(b"".join(map(decompress, packs["names"].to_pylist())))
    counts = [
        np.frombuffer(decompress(compressed), "<i8")
        for compressed in packs["counts"].to_pylist()
    ]
    due_steps = np.repeat(packs["due"].to_numpy(), list(map(len, counts)))
    return pa.table({"name": names, "count": np.concatenate(counts), "due": due_steps})


def _sum_counts(tables: Iterable[pa.Table]) -> pa.Table:
    counters = pa.concat_tables(tables)
    names = counters["name"].combine_chunks().dictionary_encode()
    counts, due_steps = np.zeros((2, len(names.dictionary)), np.int64)
    np.add.at(counts, names.indices.to_numpy(), counters["count"].to_numpy())
    due_steps[names.indices.to_numpy()] = counters["due"].to_numpy()
    return pa.table({"name": names.dictionary, "count": counts, "due": due_steps})
