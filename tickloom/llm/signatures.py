"""Corpus index stored as segments of bit-sliced Bloom filter signatures and exact term counts.

Within a segment, documents are sorted by length and grouped into bands of 64, so each slice is one machine word with
a bit per document and longer documents get wider signatures. A term is inserted once for each threshold in `TIERS`
that its count reaches. Term and tier lookups can return false positives, but never false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.columns import text_or_empty
from tickloom.llm.frames import write_large_rows
from tickloom.llm.word_arrays import (
    TokenizedWords,
    encode_lines,
    split_batches_by_size,
    decode_lines,
    mix_hashes,
    split_words,
    word_hashes,
)

# Maximum text bytes and documents per segment. An oversized document gets its own segment.
SEGMENT_BYTES, SEGMENT_DOCS = 1 << 22, 1 << 13
# Minimum term frequency of each signature tier.
TIERS = (1, 2, 4)
# Signature bits allocated and bits set per entry, chosen for a false positive rate below 1%.
BITS_PER_ENTRY, PROBES = 12, 4

_BAND_WIDTH = 64
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEGMENT_SCHEMA = pa.schema(
    {
        "n_docs": pa.int64(),
        "n_terms": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "distinct_terms": pa.list_(pa.int64()),
        "band_slices": pa.list_(pa.int64()),
        **dict.fromkeys(
            ("vocabulary", "doc_counts", "term_codes", "term_counts", "slices"),
            pa.binary(),
        ),
    }
)


def split_terms(texts: pa.Array) -> TokenizedWords:
    """Lower-case A-Z and split ``texts`` on ASCII punctuation, spaces and control characters."""
    return split_words(texts, _SEPARATORS)


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index the full ``text`` of each integer ``doc_id``, write the index to a new Parquet directory and read it back.

    Requires no shuffle. Null texts and texts without terms are skipped. Every other row is indexed as a separate
    document, without deduplication. The union of two indexes is a valid index of both corpora.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    segments = texts.mapInArrow(
        partial(_build_segments, segment_bytes=segment_bytes),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    return write_large_rows(segments, path)


def lookup_term_codes(vocabulary: pa.BinaryScalar, terms: pa.Array) -> np.ndarray:
    """Return each term's index in a segment's vocabulary, or -1 if it is missing. ``terms`` must be distinct."""
    term_indices = (
        pc.index_in(decode_lines(vocabulary.as_py()), terms).fill_null(-1).to_numpy()
    )
    codes = np.full(len(terms), -1)
    matched_codes = np.flatnonzero(term_indices >= 0)
    codes[term_indices[matched_codes]] = matched_codes
    return codes


def unpack_integers(packed: pa.BinaryScalar) -> np.ndarray:
    """Decode a segment's packed column of codes or counts into an int32 array."""
    return np.frombuffer(packed.as_buffer(), "<i4")


class Segment:
    """One row of an index. Documents are identified by their position in ``doc_ids``."""

    def __init__(self, row: pa.StructScalar):
        self.doc_ids = row["doc_ids"].values
        self._widths = row["band_slices"].values.to_numpy()
        self._slices = np.frombuffer(row["slices"].as_py(), "<u8")
        self._vocabulary_size = len(unpack_integers(row["doc_counts"]))
        self._counts = unpack_integers(row["term_counts"]).astype(np.int64)
        distinct_counts = row["distinct_terms"].values.to_numpy()
        doc_indices = np.repeat(np.arange(len(distinct_counts)), distinct_counts)
        self._entries = doc_indices * self._vocabulary_size + unpack_integers(
            row["term_codes"]
        )
        self.lengths = np.add.reduceat(
            self._counts, distinct_counts.cumsum() - distinct_counts
        )

    def claims(self, probes: np.ndarray) -> np.ndarray:
        """Test the output of `term_probes` against the signatures, returning 1 per possible (tier, term, document) match."""
        band_offsets = self._widths.cumsum() - self._widths
        bitmaps = np.bitwise_and.reduce(
            self._slices[band_offsets + (probes[..., None] * self._widths >> 31)],
            axis=1,
        )
        return np.unpackbits(
            np.ascontiguousarray(bitmaps).view(np.uint8),
            axis=-1,
            count=len(self.doc_ids),
        )

    def counts(self, doc_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return exact term frequencies, indexed by (document, term)."""
        lookup_keys = doc_indices[:, None] * self._vocabulary_size + codes
        positions = np.searchsorted(self._entries, lookup_keys).clip(
            max=len(self._entries) - 1
        )
        return np.where(
            self._entries[positions] == lookup_keys, self._counts[positions], 0
        )


def term_probes(terms: pa.Array) -> np.ndarray:
    """Return a hash per (tier, probe, term), as a 31-bit fraction that selects a slice in a band of any width."""
    seeds = np.arange(len(TIERS) * PROBES, dtype=np.uint64).reshape(
        len(TIERS), PROBES, 1
    )
    return (mix_hashes(word_hashes(terms) + seeds) >> 33).view(np.int64)


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_size(
        batches, "text", segment_bytes, max(segment_bytes // SEGMENT_DOCS, 1)
    ):
        terms = split_terms(chunk["text"])
        if len(terms.values):
            yield _segment(chunk["doc_id"], terms)


def _segment(doc_ids: pa.Array, terms: TokenizedWords) -> pa.RecordBatch:
    codes, vocabulary = terms.encoded()
    doc_lengths = np.bincount(terms.texts)
    length_order = np.argsort(-doc_lengths, kind="stable")
    entries, counts = np.unique(
        np.argsort(length_order)[terms.texts] * len(vocabulary) + codes,
        return_counts=True,
    )
    doc_indices, codes = np.divmod(entries, len(vocabulary))
    widths, slices = _build_signatures(
        doc_indices, codes, counts, term_probes(vocabulary)
    )
    packed_columns = {
        "doc_counts": np.bincount(codes),
        "term_codes": codes,
        "term_counts": counts,
    }
    row = {
        "n_docs": doc_indices[-1] + 1,
        "n_terms": len(terms.values),
        "doc_ids": doc_ids.take(length_order[: doc_indices[-1] + 1]).to_pylist(),
        "distinct_terms": np.bincount(doc_indices),
        "band_slices": widths,
        "vocabulary": encode_lines(vocabulary)[0].to_pybytes(),
        "slices": slices.tobytes(),
        **{
            name: values.astype("<i4").tobytes()
            for name, values in packed_columns.items()
        },
    }
    return pa.RecordBatch.from_pylist([row], _SEGMENT_SCHEMA)


def _build_signatures(
    doc_indices: np.ndarray, codes: np.ndarray, counts: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the number of slices in each band and the packed bit slices."""
    entries_per_band = np.bincount(
        doc_indices // _BAND_WIDTH, np.searchsorted(TIERS, counts, "right")
    )
    widths = np.ceil(entries_per_band * BITS_PER_ENTRY / _BAND_WIDTH).astype(np.int64)
    bits = np.zeros(widths.sum() * _BAND_WIDTH, bool)
    band_offsets = widths.cumsum() - widths
    for min_count, tier_probes in zip(TIERS, probes):
        doc_indices, codes, counts = (
            values[counts >= min_count] for values in (doc_indices, codes, counts)
        )
        bands, bit_positions = np.divmod(doc_indices, _BAND_WIDTH)
        first_bit = band_offsets[bands] * _BAND_WIDTH + bit_positions
        width = widths[bands]
        for probe in tier_probes:
            bits[first_bit + (probe[codes] * width >> 31) * _BAND_WIDTH] = True
    return widths, np.packbits(bits)
