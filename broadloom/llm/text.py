"""Shared utilities for text operators: input columns, folds, labelled samples and vectorized tokenization."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from broadloom.cluster import get_broadcast_limit, stage_as_parquet

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5
# Approximate bytes of text a task processes at a time, which bounds array sizes regardless of the batch size.
SLICE_BYTES = 2 << 20
# Words longer than this are rare enough to be hashed individually.
SHORT_WORD_BYTES = 32
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def in_fold(fold: int) -> Column:
    """Return whether a document is in the given fold. Ids are hashed into five folds, and a null id is in none."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def to_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label``, ignoring nulls and taking the maximum label per document."""
    non_null_labels = labels.where(col(column).isNotNull() & col("doc_id").isNotNull())
    return non_null_labels.groupBy("doc_id").agg(
        F.max(col(column).cast("int") > 0).alias("label")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the ``size`` labels with the lowest id hashes.

    ``labels`` is the output of ``to_binary_labels``.
    """
    sampled_labels = labels.orderBy(xxhash64("doc_id")).limit(size)
    return select_texts(documents).join(broadcast(sampled_labels), "doc_id")


def exclude_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on ``doc_id``. The ids are counted and broadcast only if they fit."""
    ids = stage_as_parquet(excluded.select("doc_id").distinct())
    can_broadcast = 64 * ids.count() <= get_broadcast_limit(documents.sparkSession)
    return documents.join(
        ids.hint("broadcast" if can_broadcast else "merge"),
        documents["doc_id"] == ids["doc_id"],
        "left_anti",
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``size`` bytes of ``text``, without splitting any text."""
    for batch in batches:
        if batch.num_rows:
            _, bounds = get_utf8_buffers(batch["text"])
            split_points = [
                0,
                *(np.flatnonzero(np.diff(bounds[:-1] // size)) + 1),
                batch.num_rows,
            ]
            for start, end in zip(split_points, split_points[1:]):
                yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a word, as defined by ``WORD_PATTERN``."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to letters and digits.

    Non-ASCII characters count as alphanumeric unless they are in one of the common punctuation blocks.
    """
    mask = (
        ((data | 0x20) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    latin1_punct = np.flatnonzero(data == 0xC2)
    mask[latin1_punct] = mask[latin1_punct + 1] = False
    three_byte_punct = np.flatnonzero((data | 1) == 0xE3)
    three_byte_punct = three_byte_punct[data[three_byte_punct + 1] == 0x80]
    mask[three_byte_punct] = mask[three_byte_punct + 1] = mask[three_byte_punct + 2] = (
        False
    )
    return mask


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Words are byte ranges of ``data``; text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array, is_word_byte=not_space) -> "Words":
        data, bounds = get_utf8_buffers(texts)
        in_word = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words that lies within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def strings(self) -> pa.Array:
        byte_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(self.data)
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Short words are hashed in vectorized passes of eight bytes each."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        hashes = mix64(np.arange(SHORT_WORD_BYTES + 1, dtype=np.uint64)).take(
            lengths, mode="clip"
        )
        for offset in range(0, SHORT_WORD_BYTES, 8):
            active_idx = np.flatnonzero(lengths > offset) if offset else slice(None)
            chunk = uint64_view[
                self.starts[active_idx] + offset
            ] & BYTE_PREFIX_MASKS.take(lengths[active_idx] - offset, mode="clip")
            hashes[active_idx] = mix64(hashes[active_idx] ^ chunk)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a combined hash for every sliding window of ``length`` consecutive hashes."""
    num_windows = max(len(hashes) - length + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(length):
        combined += hashes[offset : offset + num_windows]
        combined *= np.uint64(0x9E3779B97F4A7C15)
    return mix64(combined)
