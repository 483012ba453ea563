"""Streaming byte-level BPE: text is consumed in chunks, and tokens are emitted once they are stable.

Further input can change only the last `lookahead` bytes of a tokenization, a bound derived from the merge list
alone. The encoder therefore buffers a bounded window, regardless of the length of the text or of any word in it.
"""

import codecs
import json
import re
import sys
import weakref
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from tokenizers import Regex, normalizers

from tickloom.llm.columns import apply_in_batches, text_or_empty, temp_column_name

# Chunk size, in characters for the encoder and in tokens for the decoder.
CHUNK_SIZE = 1 << 14
# Maximum number of pre-tokens cached per worker, and maximum length in characters of a cached pre-token.
CACHE_ENTRIES, CACHE_PIECE_LENGTH = 400_000, 32
# Token ids take about twice the memory of a token count, so the encoding cache has fewer entries.
ENCODE_CACHE_SIZE = 170_000

# The standard byte-level BPE pre-tokenization regex, with placeholders for letters L, numbers N and whitespace S.
_SPLIT_TEMPLATE = (
    "'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Maximum number of characters the regex inspects past the end of a pre-token.
_SPLIT_LOOKAHEAD = 2
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")
_NO_MERGE = sys.maxsize


def encode_texts(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, replacing any existing column of that name.

    Returns one row per input row, without a shuffle. Null and empty texts produce no tokens. No special tokens are
    added, but a special token's string within a text is encoded as that token.
    """

    def encode_batch(texts: pa.Array) -> list[np.ndarray]:
        return list(
            map(get_worker_instance(vocabulary, Encoder).encode, texts.to_pylist())
        )

    return docs.withColumn(
        "token_ids", apply_in_batches(text_or_empty("text"), "array<int>", encode_batch)
    )


def decode_tokens(df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into ``decoded``, replacing any existing column of that name.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> list[str]:
        decoder = get_worker_instance(vocabulary, Decoder)
        return [decoder.decode(ids.values.fill_null(-1).to_numpy()) for ids in id_lists]

    ids = coalesce(col("token_ids"), F.array().cast("array<int>"))
    return df.withColumn("decoded", apply_in_batches(ids, "string", decode_batch))


def round_trip(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Equivalent to `encode_texts` followed by `decode_tokens`, using one Python worker per task instead of two."""

    def round_trip_batch(texts: pa.Array) -> list[tuple[np.ndarray, str]]:
        encoder = get_worker_instance(vocabulary, Encoder)
        decoder = get_worker_instance(vocabulary, Decoder)
        return [
            (ids, decoder.decode(ids)) for ids in map(encoder.encode, texts.to_pylist())
        ]

    temp_col = temp_column_name()
    schema = "struct<token_ids: array<int>, decoded: string>"
    result_df = docs.withColumn(
        temp_col, apply_in_batches(text_or_empty("text"), schema, round_trip_batch)
    )
    return result_df.withColumns(
        {field: col(temp_col)[field] for field in ("token_ids", "decoded")}
    ).drop(temp_col)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's vocabulary, so executors do not need access to ``path``."""
    return spark.sparkContext.broadcast(read_vocabulary(path))


def get_worker_instance(shared: Broadcast, factory: Callable):
    """Return ``factory(shared.value)``, built once per Python worker and cached across tasks."""
    if factory.__name__ not in shared.value:
        # A reused worker still holds Arrow buffers from earlier jobs.
        pa.default_memory_pool().release_unused()
        shared.value[factory.__name__] = factory(shared.value)
    return shared.value[factory.__name__]


def read_vocabulary(path: str) -> dict:
    """Parse a byte-level BPE ``tokenizer.json`` into a plain dict. Raises ValueError for other tokenizer types."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        spec["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_to_id = model["vocab"]
    alphabet = _byte_alphabet()
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    tokens = {
        token_id: bytes(map(char_to_byte.__getitem__, token))
        for token, token_id in token_to_id.items()
    }
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    return {
        "tokens": tokens
        | {token["id"]: token["content"].encode() for token in added_tokens},
        "specials": {token["content"]: token["id"] for token in added_tokens},
        "byte_ids": [token_to_id[char] for char in alphabet],
        "merges": merges,
        "lookahead": compute_lookahead(
            merges, {token_id: len(token) for token_id, token in tokens.items()}
        ),
        # Python matches character classes much faster if they stay within the Basic Multilingual Plane.
        "basic_split": _build_split_pattern(0x10000),
        "full_split": _build_split_pattern(0x40000),
    }


def compute_lookahead(
    merges: Sequence[tuple[int, int, int]], length: dict[int, int]
) -> int:
    """Return an upper bound on the number of trailing bytes of a word that further input can retokenize.

    ``merges`` holds (left, right, merged) rules in priority order. A change propagates left by one token whenever a
    rule merges that token with the changed suffix. The next such rule must come later in the list, and its right
    operand must start with that token. The longest such chain gives the bound.
    """
    rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    is_ordered = all(
        rank_by_token.get(part, -1) < rank
        for rank, rule in enumerate(merges)
        for part in rule[:2]
    )
    if len(rank_by_token) < len(merges) or not is_ordered:
        raise ValueError(
            "each token must be made by one rule, before any rule that uses it"
        )
    lookahead_by_token = dict.fromkeys(length, 0)
    for left, right, _ in reversed(merges):
        chain_length = length[left] + lookahead_by_token[left]
        while right is not None:
            lookahead_by_token[right] = max(lookahead_by_token[right], chain_length)
            right = merges[rank_by_token[right]][0] if right in rank_by_token else None
    return max(lookahead_by_token.values(), default=0)


class BoundedCache(dict):
    """A cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable, max_entries: int | None = None):
        self._compute = compute
        self._entries = max_entries or CACHE_ENTRIES

    def __missing__(self, piece: str):
        value = self._compute(piece)
        if len(self) >= self._entries:
            self.clear()
        if len(piece) <= CACHE_PIECE_LENGTH:
            self[piece] = value
        return value


class Encoder:
    """Streaming encoder from text to token ids."""

    def __init__(self, vocabulary: dict):
        self.specials = vocabulary["specials"]
        self._tokens = vocabulary["tokens"]
        self._byte_ids = vocabulary["byte_ids"]
        self._lookahead = vocabulary["lookahead"]
        self._rank = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary["merges"])
        }
        self._merged = [merged for _, _, merged in vocabulary["merges"]]
        self._basic = re.compile(vocabulary["basic_split"])
        self._full = re.compile(vocabulary["full_split"])
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._unsettled = _SPLIT_LOOKAHEAD + max(map(len, self.specials), default=0)
        # Avoid a reference cycle so the cache is freed as soon as a worker drops the vocabulary.
        encoder = weakref.proxy(self)
        self._packed = BoundedCache(
            lambda piece: _pack_ids(encoder.encode_piece(piece)), ENCODE_CACHE_SIZE
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a complete text by collecting the output of `stream`."""
        return np.frombuffer(b"".join(self.stream(_iter_chunks(text))), np.int32)

    def stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield packed 32-bit token ids for the concatenated ``chunks`` once further input cannot change them.

        Between chunks, it buffers a few characters whose split may change and the unstable bytes of a partial word.
        """
        pending_text, pending_bytes = "", b""
        for chunk, is_last in _with_last_flag(chunks):
            pieces = self.split(pending_text + chunk)
            partial_word, pending_text = (
                ("", "") if is_last else self._hold_back(pieces)
            )
            if pending_bytes and pieces:
                yield _pack_ids(
                    self._encode_bytes(pending_bytes + pieces.pop(0).encode())
                )
                pending_bytes = b""
            yield b"".join(map(self._packed.__getitem__, pieces))
            if partial_word:
                stable_ids, pending_bytes = self._take_stable(
                    pending_bytes + partial_word.encode()
                )
                yield _pack_ids(stable_ids)

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens and special token strings. Merges never cross these boundaries."""
        find_all = (self._full if _NON_BMP_CHAR.search(text) else self._basic).findall
        first, *rest = self._special.split(text)
        pieces = find_all(first)
        for special, ordinary in zip(rest[::2], rest[1::2]):
            pieces += [special, *find_all(ordinary)]
        return pieces

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one complete piece returned by `split`."""
        return (
            [self.specials[piece]]
            if piece in self.specials
            else self._encode_bytes(piece.encode())
        )

    def _hold_back(self, pieces: list[str]) -> tuple[str, str]:
        """Pop the pieces that further input could change. Returns the first one's stable prefix and the remainder."""
        pending_text = ""
        while pieces and len(pending_text) < self._unsettled:
            pending_text = pieces.pop() + pending_text
        # Only a run of a single character class can be this long, and splitting can resume anywhere in such a run.
        tail_size = 2 * self._unsettled
        return (
            (pending_text[:-tail_size], pending_text[-tail_size:])
            if len(pending_text) > 2 * tail_size
            else ("", pending_text)
        )

    def _encode_bytes(self, word: bytes) -> list[int]:
        if len(word) <= self._lookahead:
            return self._merge(word)
        stable_ids, remainder = self._take_stable(word)
        return stable_ids + self._merge(remainder)

    def _take_stable(self, word: bytes) -> tuple[list[int], bytes]:
        """Encode a word's prefix with a sliding window. Returns the stable token ids and the remaining bytes."""
        stable_ids = []
        start = 0
        window_size = 3 * self._lookahead + 1
        while len(word) - start > window_size:
            window_start = start
            limit = start + window_size - self._lookahead
            for token in self._merge(word[start : start + window_size]):
                if start + len(self._tokens[token]) > limit:
                    break
                stable_ids.append(token)
                start += len(self._tokens[token])
            if start == window_start:
                window_size *= 2
        return stable_ids, word[start:]

    def _merge(self, window: bytes) -> list[int]:
        """Repeatedly apply the highest-priority merge rule, leftmost match first, until none applies."""
        get_rank = self._rank.get
        ids = list(map(self._byte_ids.__getitem__, window))
        ranks = list(map(get_rank, pairwise(ids), repeat(_NO_MERGE)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            ids[index] = merged = self._merged[min_rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], merged), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged, ids[index + 1]), _NO_MERGE)
        return ids


class Decoder:
    """Streaming decoder from token ids to text."""

    def __init__(self, vocabulary: dict):
        tokens = vocabulary["tokens"]
        # Out-of-range ids map to the extra empty entry at the end.
        self._bytes = np.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)], object
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of ids by collecting the output of `stream`."""
        return "".join(self.stream(_iter_chunks(ids)))

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the text of the concatenated ``chunks``, buffering at most three bytes of an incomplete character."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids, is_last in _with_last_flag(chunks):
            yield utf8_decoder.decode(
                b"".join(self._bytes[ids.clip(-1, len(self._bytes) - 1)].tolist()),
                is_last,
            )


def _iter_chunks(values: Sequence) -> Iterator[Sequence]:
    return (
        values[start : start + CHUNK_SIZE]
        for start in range(0, len(values), CHUNK_SIZE)
    )


def _with_last_flag(items: Iterable) -> Iterator[tuple]:
    iterator = iter(items)
    item = next(iterator, None)
    while item is not None:
        next_item = next(iterator, None)
        yield item, next_item is None
        item = next_item


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _byte_alphabet() -> list[str]:
    """Return each byte's character in tokenizer files: visible Latin-1 maps to itself, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


@cache
def _build_split_pattern(code_points: int) -> str:
    """Expand `_SPLIT_TEMPLATE` with the tokenizers library's character classes, regardless of Python's Unicode version.

    Unicode has no letters, numbers or spaces beyond its first four planes.
    """
    chars = "".join(map(chr, [*range(0xD800), *range(0xE000, code_points)]))

    def build_ranges(char_class: str) -> str:
        members = np.array(
            list(
                map(
                    ord,
                    normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
                        chars
                    ),
                )
            )
        )
        runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    return _SPLIT_TEMPLATE.format(
        L=build_ranges(r"\p{L}"), N=build_ranges(r"\p{N}"), S=build_ranges(r"\s")
    )
