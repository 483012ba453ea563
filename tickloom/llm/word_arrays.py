"""Vectorised word tokenisation that avoids creating a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_SPACE, _BREAK = b" ", b"\n"
# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedWords(NamedTuple):
    """The words of a batch of texts, in order, with the index of each word's text and piece (break-delimited span)."""

    values: pa.LargeBinaryArray
    texts: np.ndarray
    pieces: np.ndarray

    def encoded(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(
    texts: pa.Array, separators: bytes = b"", breaks: bytes = b""
) -> TokenizedWords:
    """Lower-case A-Z in non-null ``texts`` and split them on spaces, newlines and the given ASCII bytes.

    A newline, any byte in ``breaks`` or the end of a text also ends the current piece.
    """
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators + breaks,
        string.ascii_lowercase.encode()
        + _SPACE * len(separators)
        + _BREAK * len(breaks),
    )
    lines, offsets = encode_lines(texts)
    normalized = lines.to_pybytes().translate(translation_table)
    data = np.frombuffer(normalized, np.uint8)
    is_break = data == ord(_BREAK)
    starts, ends = (
        np.flatnonzero(np.diff(is_break | (data == ord(_SPACE)), prepend=True))
        .reshape(-1, 2)
        .T
    )
    values = _binary_array(
        normalized.translate(None, _SPACE + _BREAK),
        np.append(0, np.cumsum(ends - starts)),
    )

    def get_span_indices(boundaries: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.arange(len(boundaries)),
            np.diff(np.searchsorted(starts, boundaries), prepend=0),
        )

    return TokenizedWords(
        values,
        get_span_indices(offsets[1:]),
        get_span_indices(np.flatnonzero(is_break)),
    )


def encode_lines(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Encode non-null ``values`` as newline-terminated lines, returning a single buffer and the value offsets."""
    if not len(values):
        return pa.py_buffer(b""), np.zeros(1, np.int64)
    lines = join_words(
        [values.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary())], _BREAK
    )
    offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1)
    return lines.buffers()[2][: offsets[-1]], offsets


def decode_lines(lines: bytes) -> pa.LargeBinaryArray:
    """Decode a buffer produced by `encode_lines`. The original values must not contain newlines."""
    ends = np.flatnonzero(np.frombuffer(lines, np.uint8) == ord(_BREAK))
    return _binary_array(
        lines.translate(None, _BREAK), np.append(0, ends - np.arange(len(ends)))
    )


def join_words(
    columns: Iterable[pa.Array], separator: bytes = _SPACE
) -> pa.LargeBinaryArray:
    """Concatenate the binary ``columns`` row by row with ``separator``."""
    return pc.binary_join_element_wise(
        *columns, pa.scalar(separator, pa.large_binary())
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit hashes so that every output bit depends on all input bits."""
    for multiplier in _MULTIPLIERS:
        hashes = (hashes ^ hashes >> 31) * multiplier
    return hashes ^ hashes >> 31


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int,
    min_row_bytes: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with at most ``max_bytes`` in ``column``. An oversized row gets its own chunk.

    Each row counts as at least ``min_row_bytes``, which also limits the number of rows per chunk.
    """
    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch[column]).to_numpy(), min_row_bytes)
        offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def _binary_array(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
