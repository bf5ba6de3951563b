"""The words of a batch of texts as NumPy arrays, for operators that work inside tasks."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = ord(" ")


def make_translation_table(separators: str = "", lower: bool = True) -> bytes:
    """A byte table that makes spaces of ASCII white space and ``separators``, and a-z of A-Z."""
    gaps = (string.whitespace + separators).encode()
    capitals = string.ascii_uppercase.encode() if lower else b""
    return bytes.maketrans(gaps + capitals, b" " * len(gaps) + capitals.lower())


LOWER_CASE_TABLE = make_translation_table()

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit affects all others (SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def extend_hashes(heads: np.ndarray, tails: np.ndarray | int) -> np.ndarray:
    """The hashes of sequences, given those of their beginnings and of their last items."""
    return splitmix64(heads * _GOLDEN_GAMMA + tails)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, followed by where the last ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range ``start, ..., start + length - 1``, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run ``values[bounds[i]:bounds[i + 1]]``; 0 for an empty run."""
    filled = np.diff(bounds) > 0
    found = np.add.reduceat(values, bounds[:-1][filled])
    sums = np.zeros(len(filled), found.dtype)
    sums[filled] = found
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which runs of equal values begin."""
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return np.flatnonzero(fresh)


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Each text in UTF-8; a null text is empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, table: bytes = LOWER_CASE_TABLE
    ) -> "Words":
        """Split texts at the bytes that ``table`` turns into spaces."""
        encoded = utf8_bytes(texts)
        # The margins let eight bytes be read from any place in a word.
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(table), np.uint8
        )
        inside = data != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        text_starts = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        lengths = self.lengths
        hashes = self._hash_lanes(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        more = (lengths[long] - 1) // 8
        word = np.repeat(long, more)
        skipped = 8 * concat_ranges(np.ones_like(more), more)
        rest = self._hash_lanes(self.starts[word] + skipped, lengths[word] - skipped)
        hashes[long] += sum_segments(rest, lengths_to_offsets(more))
        return hashes

    def _hash_lanes(self, places: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        content = lanes[places] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return extend_hashes(bytes_left.view(np.uint64), content)
