"""Vectorized tokenization and 64-bit word and n-gram hashing, without per-word Python objects."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# Code point ranges for general punctuation and symbols, CJK punctuation, and full-width symbols.
WIDE_SYMBOL_RANGES = (
    (0x2000, 0x303F),
    (0xFF00, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
)

# Scripts without spaces between words: Thai, Lao, Tibetan and Myanmar; Khmer; kana; and Han.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)


class Runs(NamedTuple):
    """A ragged array with one run per text. Run ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each run."""
        return np.diff(self.bounds)

    def sums(self) -> np.ndarray:
        """Return the sum of each run."""
        non_empty = np.flatnonzero(self.sizes)
        sums = np.zeros(len(self.bounds) - 1, np.result_type(self.values, np.int64))
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Runs":
        """Filter the values of each run with a boolean mask."""
        return Runs(self.values[mask], sizes_to_offsets(Runs(mask, self.bounds).sums()))

    def take(self, indices: np.ndarray) -> "Runs":
        """Select the runs at the given indices, in that order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return Runs(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def followed_by(self, other: "Runs") -> "Runs":
        """Concatenate these runs with those of ``other``."""
        bounds = np.append(self.bounds, self.bounds[-1] + other.bounds[1:])
        return Runs(np.append(self.values, other.values), bounds)

    def distinct(self) -> "Runs":
        """Sort and deduplicate the values within each run."""
        values = self.values.copy()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            values[start:end].sort()
        is_first = mark_run_starts(values)
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        return Runs(values, self.bounds).where(is_first)

    def grams(self, n: int) -> "Runs":
        """Hash the n-grams of each run. A non-empty run shorter than ``n`` produces one n-gram."""
        padded = np.insert(
            self.values.view(np.uint64), np.repeat(self.bounds[1:], n - 1), 0
        )
        n_windows = max(len(padded) - n + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(n):
            hashes *= _GOLDEN
            hashes += padded[offset : offset + n_windows]
        counts = np.minimum(self.sizes, np.maximum(self.sizes - n + 1, 1))
        starts = self.bounds[:-1] + (n - 1) * np.arange(len(counts))
        return Runs(
            mix(hashes[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
        )


class Words(NamedTuple):
    """The UTF-8 bytes of a batch of texts, with the start and end offsets of each word."""

    text: Runs
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, lowercasing ASCII letters."""
        return cls.verbatim(pc.ascii_lower(texts))

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, preserving case."""
        text = to_utf8_bytes(texts)
        return cls.marked(
            text, (text.values != ord(" ")) & ~in_ascii_range(text.values, "\t", "\r")
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Extract lowercase alphanumeric words, so that case and punctuation are ignored.

        In scripts without spaces, each character is treated as a word.
        """
        text = to_utf8_bytes(pc.utf8_lower(texts))
        in_word = is_letter(text.values) | in_ascii_range(text.values, "0", "9")
        offsets, n_bytes = _find_chars_in_ranges(text.values, UNSPACED_SCRIPT_RANGES)
        in_word[concat_ranges(offsets, n_bytes)] = False
        _, starts, ends = cls.marked(text, in_word)
        idx = np.searchsorted(starts, offsets)
        return cls(
            text,
            np.insert(starts, idx, offsets),
            np.insert(ends, idx, offsets + n_bytes),
        )

    @classmethod
    def marked(cls, text: Runs, in_word: np.ndarray) -> "Words":
        """Extract words from :func:`to_utf8_bytes` output, given a mask of the bytes in words."""
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(text, edges[0::2].copy(), edges[1::2].copy())

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text.bounds)

    def hashes(self) -> Runs:
        """Hash each word in 8-byte chunks."""
        padded = np.append(self.text.values, np.zeros(8, np.uint8))
        windows = np.ndarray(len(self.text.values), "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix(chunks + remaining.view(np.uint64) * _GOLDEN)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, n_extra_chunks)
        offset = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word,
            hash_chunks(self.starts[word] + offset, lengths[word] - offset),
        )
        return Runs(hashes, self.bounds)


def to_utf8_bytes(texts: pa.Array) -> Runs:
    """Return the UTF-8 bytes of each text, with one trailing space appended."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    return Runs(np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets)


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters in lowercased UTF-8.

    All non-ASCII characters count as letters, except Latin-1 symbols (U+0080 to U+00BF) and
    ``WIDE_SYMBOL_RANGES``.
    """
    mask = (data >= 0x80) | in_ascii_range(data, "a", "z")
    latin1 = np.flatnonzero(data == 0xC2)
    mask[
        np.concatenate(
            [
                latin1,
                latin1 + 1,
                concat_ranges(*_find_chars_in_ranges(data, WIDE_SYMBOL_RANGES)),
            ]
        )
    ] = False
    return mask


def _find_chars_in_ranges(
    data: np.ndarray, ranges: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and byte length of each character in the given code point ranges.

    The ranges must be sorted and start at U+0800 or above.
    """
    offsets = np.flatnonzero(data >= 0xE0)
    lead, *rest = (
        data.take(offsets + i, mode="clip").astype(np.int64) for i in range(4)
    )
    is_4byte = lead >= 0xF0
    codes = (
        (lead & 0x0F) << 18
        | (rest[0] & 0x3F) << 12
        | (rest[1] & 0x3F) << 6
        | rest[2] & 0x3F
    )
    edges = np.add(ranges, [0, 1]).ravel()
    in_range = (
        np.searchsorted(edges, np.where(is_4byte, codes, codes >> 6), side="right") % 2
        == 1
    )
    return offsets[in_range], 3 + is_4byte[in_range]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _FIRST
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _SECOND
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each value, given the run sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def mask_to_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets, including the final end offset."""
    return np.append(np.flatnonzero(is_start), len(is_start))
