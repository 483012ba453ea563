"""Exact token counts in a single pass, without a shuffle.

A text's token count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a broadcast open-addressing
table of 64-bit hashes and one-byte counts. The rest are encoded on demand and stored in a bounded per-worker cache.
The frequent pre-tokens are taken from the BPE merge list, since BPE repeatedly merges the most frequent pair.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickloom.llm.bpe import (
    CACHE_PIECE_LENGTH,
    BoundedCache,
    Encoder,
    get_worker_instance,
)
from tickloom.llm.columns import apply_in_batches, text_or_empty
from tickloom.llm.word_arrays import word_hashes


def count_tokens(
    docs: DataFrame, vocabulary: Broadcast, table_entries: int = 200_000
) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens in the full ``text``.

    Returns one row per input row, so empty input gives empty output. Null and empty texts have 0 tokens, and a special
    token's string counts as 1. ``table_entries`` caps the pre-tokens in the lookup table and only affects performance.
    """
    table = docs.sparkSession.sparkContext.broadcast(
        build_hash_table(*get_frequent_pretokens(vocabulary.value, table_entries))
    )

    def count_batch(texts: pa.Array) -> np.ndarray:
        cache = get_worker_instance(vocabulary, PieceLengths)
        pretokens_per_text = [cache.split(text) for text in texts.to_pylist()]
        pretokens = pa.array(
            list(chain.from_iterable(pretokens_per_text)), pa.large_string()
        ).dictionary_encode()
        counts = lookup_token_counts(
            *table.value, _hash_pretokens(pretokens.dictionary)
        )
        misses = np.flatnonzero(counts == 0)
        counts[misses] = list(
            map(
                cache.__getitem__,
                pretokens.dictionary.take(misses).to_numpy(zero_copy_only=False),
            )
        )
        cumulative_counts = np.append(0, counts[pretokens.indices.to_numpy()].cumsum())
        return np.diff(cumulative_counts[np.cumsum([0, *map(len, pretokens_per_text)])])

    return docs.withColumn(
        "n_tokens", apply_in_batches(text_or_empty("text"), "long", count_batch)
    )


class PieceLengths(BoundedCache):
    """Per-worker cache of token counts for pre-tokens missing from the broadcast table."""

    def __init__(self, vocabulary: dict):
        encoder = Encoder(vocabulary)
        super().__init__(lambda pretoken: len(encoder.encode_piece(pretoken)))
        self.split = encoder.split


def get_frequent_pretokens(
    vocabulary: dict, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and token counts of the first ``limit`` vocabulary entries that are valid pre-tokens."""
    encoder = Encoder(vocabulary)

    def iter_pretokens() -> Iterator[str]:
        for token_id in chain(
            vocabulary["byte_ids"],
            (merged_id for *_, merged_id in vocabulary["merges"]),
        ):
            pretoken = vocabulary["tokens"][token_id].decode(errors="replace")
            if (
                "\ufffd" not in pretoken
                and len(pretoken) <= CACHE_PIECE_LENGTH
                and encoder.split(pretoken) == [pretoken]
            ):
                yield pretoken

    pretokens = list(islice(iter_pretokens(), limit))
    return _hash_pretokens(pretokens), np.array(
        [len(encoder.encode_piece(pretoken)) for pretoken in pretokens]
    )


def build_hash_table(
    hashes: np.ndarray, token_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a linear-probing table of distinct ``hashes`` with a load factor below 0.5. A count of 0 marks an empty slot."""
    mask = (2 << len(hashes).bit_length()) - 1
    keys = np.zeros(mask + 1, np.int64)
    values = bytearray(mask + 1)
    for key, count in zip(hashes.tolist(), token_counts.tolist()):
        slot = key & mask
        while values[slot]:
            slot = (slot + 1) & mask
        keys[slot], values[slot] = key, count
    return keys, np.array(values, np.uint8)


def lookup_token_counts(
    keys: np.ndarray, values: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the stored token count for each hash, or 0 on a miss."""
    mask = len(keys) - 1
    slots = hashes & mask
    pending = np.flatnonzero(keys[slots] != hashes)
    while len(
        pending := pending[
            (values[slots[pending]] > 0) & (keys[slots[pending]] != hashes[pending])
        ]
    ):
        slots[pending] = (slots[pending] + 1) & mask
    return values[slots].astype(np.int64)


def _hash_pretokens(pretokens: Sequence[str] | pa.Array) -> np.ndarray:
    return word_hashes(
        pa.array(pretokens, pa.large_string()).cast(pa.large_binary())
    ).view(np.int64)
