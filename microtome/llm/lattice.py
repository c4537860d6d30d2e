"""Segmentation lattices over a token vocabulary, with forward-backward inference.

Words are processed in batches, one byte position per step, so each step is a few vectorized
array operations.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from microtome.llm.words import counts_to_offsets


class Trie(NamedTuple):
    """A bitmap trie of token prefixes, ordered by length so that node b < 256 is the single byte b.

    Each node has four 64-bit blocks in ``children``, in which bit b is set if the node has a child
    for byte b. ``first_child`` holds the child node for each block's lowest set bit, and ``piece``
    holds each node's token id, or -1 if the prefix is not a token.
    """

    children: np.ndarray
    first_child: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, tokens: Sequence[bytes]) -> "Trie":
        prefixes = {token[:n] for token in tokens for n in range(1, len(token) + 1)}
        node_ids = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = np.array(
            [node_ids[p[:-1]] << 8 | p[-1] for p in node_ids if len(p) > 1], np.uint64
        )
        children = np.zeros(4 * len(node_ids), np.uint64)
        np.bitwise_or.at(children, edges >> 6, 1 << (edges & 63))
        token_ids = np.full(len(node_ids), -1)
        token_ids[[node_ids[token] for token in tokens]] = np.arange(len(tokens))
        return cls(
            children, 256 + counts_to_offsets(np.bitwise_count(children)), token_ids
        )

    def follow(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the nodes with a child for their next byte, and those children."""
        block_idx = 4 * nodes + (next_bytes >> 6)
        shifted_bits = self.children[block_idx] << (63 - (next_bytes & 63))
        matched = np.flatnonzero(shifted_bits.view(np.int64) < 0)
        return (
            matched,
            self.first_child[block_idx[matched]]
            + np.bitwise_count(shifted_bits[matched])
            - 1,
        )


class _Step(NamedTuple):
    """The lattice edges ending at one byte position: word index, source state and token id."""

    word: np.ndarray
    source: np.ndarray
    piece: np.ndarray


class Lattice:
    """All token occurrences in a batch of non-empty words.

    A state is a (word, bytes consumed) pair. Words are sorted by descending length, so the states
    after t bytes are contiguous, starting at ``self._states[t]``.
    """

    def __init__(self, words: pa.Array, trie: Trie):
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(pa.concat_arrays([words]).buffers()[2] or b"", np.uint8)
        order = np.argsort(-lengths, kind="stable")
        starts = counts_to_offsets(lengths)[order]
        active_counts = len(words) - np.cumsum(np.bincount(lengths))[:-1]
        self._states = counts_to_offsets(np.append(len(words), active_counts))
        self._final = self._states[lengths] + np.argsort(order)
        self._steps = []

        word_ids = sources = nodes = np.empty(0, np.int64)
        for position, n_words in enumerate(active_counts):
            next_bytes = data[starts[:n_words] + position]
            active_word_ids = np.arange(n_words)
            active_paths = np.flatnonzero(word_ids < n_words)
            matched, child_nodes = trie.follow(
                nodes[active_paths], next_bytes[word_ids[active_paths]]
            )
            word_ids = np.concatenate(
                [active_word_ids, word_ids[active_paths[matched]]]
            )
            sources = np.concatenate(
                [
                    active_word_ids + self._states[position],
                    sources[active_paths[matched]],
                ]
            )
            nodes = np.concatenate([next_bytes, child_nodes])
            token_ids = trie.piece[nodes]
            terminal = np.flatnonzero(token_ids >= 0)
            self._steps.append(
                _Step(word_ids[terminal], sources[terminal], token_ids[terminal])
            )

    def log_likelihoods(self, log_p: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all segmentations."""
        return self._forward(log_p)[self._final]

    def expected_counts(self, log_p: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return each token's expected count, weighting segmentations by their probability."""
        alpha = self._forward(log_p)
        state_counts = np.zeros(len(alpha))
        token_counts = np.zeros(len(log_p))
        state_counts[self._final] = word_counts
        for position, (word_ids, sources, token_ids) in reversed(
            list(enumerate(self._steps))
        ):
            targets = self._states[position + 1] + word_ids
            edge_counts = state_counts[targets] * np.exp(
                alpha[sources] + log_p[token_ids] - alpha[targets]
            )
            state_counts[sources] += edge_counts
            np.add.at(token_counts, token_ids, edge_counts)
        return token_counts

    def _forward(self, log_p: np.ndarray) -> np.ndarray:
        """Run the forward algorithm and return the log probability of reaching each state.

        Sums are scaled by the state one byte earlier to prevent underflow.
        """
        alpha = np.zeros(self._states[-1])
        for position, (word_ids, sources, token_ids) in enumerate(self._steps):
            prev_start, start, end = self._states[position : position + 3]
            log_scale = alpha[prev_start : prev_start + end - start]
            path_probs = np.exp(alpha[sources] + log_p[token_ids] - log_scale[word_ids])
            alpha[start:end] = log_scale + np.log(np.bincount(word_ids, path_probs))
        return alpha
