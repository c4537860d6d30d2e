"""Vectorised word tokenisation and shingling over flat arrays, for use inside Spark tasks."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")
_SHINGLE_SEED = 42


def build_word_rule(separators: bytes, lower: bool = False) -> bytes:
    """Build a translation table mapping ASCII ``separators`` to spaces and, optionally, A-Z to a-z."""
    uppercase = string.ascii_uppercase.encode() if lower else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-ASCII punctuation mark or symbol with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range containing each element, given the range ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive ranges to offsets starting at 0."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def split_ranges(offsets: np.ndarray, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each range into chunks of at most ``chunk_size``.

    Return the chunk start positions and each range's offsets into that array.
    """
    chunk_offsets = counts_to_offsets(-(-np.diff(offsets) // chunk_size))
    parent_idx = offsets_to_parent_indices(chunk_offsets)
    return (
        offsets[parent_idx]
        + (np.arange(chunk_offsets[-1]) - chunk_offsets[parent_idx]) * chunk_size,
        chunk_offsets,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on 64-bit integers."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Shingles(NamedTuple):
    """Space-separated word n-grams, stored as byte ranges of ``data``.

    The shingles of text ``t`` have indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each shingle with XXH64 and seed 42, matching Spark's ``xxhash64``."""
        data, digest = self.data, xxhash.xxh64_intdigest
        ranges = zip(self.starts.data, self.ends.data)
        hashes = (digest(data[start:end], _SHINGLE_SEED) for start, end in ranges)
        return np.fromiter(hashes, np.uint64, len(self.starts))

    def of_text(self, text_idx: int) -> Iterator[bytes]:
        span = slice(*self.bounds[text_idx : text_idx + 2])
        return (
            self.data[start:end]
            for start, end in zip(self.starts[span].data, self.ends[span].data)
        )


class Words(NamedTuple):
    """Tokenised texts in one ``data`` buffer, where ``offsets`` point to each word's leading space.

    The words of text ``t`` have indices ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, rule: bytes) -> "Words":
        """Tokenise texts using a rule from ``build_word_rule``. Texts must not be null."""
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        text_starts = counts_to_offsets(pc.binary_length(prefixed).to_numpy())
        content = prefixed.buffers()[2][: text_starts[-1]].to_pybytes().translate(rule)
        raw = np.frombuffer(content, np.uint8)
        keep_mask = raw != _SPACE
        leading_spaces = np.flatnonzero(keep_mask[1:] > keep_mask[:-1])
        keep_mask[leading_spaces] = True
        data = raw[keep_mask]
        offsets = np.append(np.flatnonzero(data == _SPACE), len(data))
        return cls(data, offsets, np.searchsorted(leading_spaces, text_starts))

    def array(self) -> pa.Array:
        """Return the words as a binary array, each with its leading space."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode ``array()``, returning the distinct words and each word's index."""
        encoded = self.array().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def characters(self) -> np.ndarray:
        """Return each word's length in code points."""
        return pc.utf8_length(self.array().view(pa.large_string())).to_numpy() - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def cut(self, max_bytes: int) -> "Words":
        """Split words longer than ``max_bytes`` into consecutive chunks, reusing the same buffer."""
        if np.diff(self.offsets).max(initial=0) <= max_bytes:
            return self
        starts, chunk_offsets = split_ranges(self.offsets, max_bytes)
        return Words(
            self.data, np.append(starts, len(self.data)), chunk_offsets[self.bounds]
        )

    def shingles(self, length: int) -> Shingles:
        """Return all shingles of ``length`` words.

        A shorter text yields a single shingle, or none if it has no words.
        """
        n_words = np.diff(self.bounds)
        bounds = counts_to_offsets(np.maximum(n_words - length + 1, n_words > 0))
        text_idx = offsets_to_parent_indices(bounds)
        start_word = np.arange(bounds[-1]) + (self.bounds - bounds)[text_idx]
        end_word = np.minimum(start_word + length, self.bounds[1:][text_idx])
        return Shingles(
            self.data.tobytes(),
            self.offsets[start_word] + 1,
            self.offsets[end_word],
            bounds,
        )
