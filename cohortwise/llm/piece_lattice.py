"""Build the lattice of all subword segmentations of a text and sample from it exactly.

Texts are split wherever no piece can span two adjacent bytes. The resulting units, mostly words,
are independent, so the forward pass runs once per distinct unit in a batch, and only the backward
sampling runs per occurrence.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from cohortwise.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    slice_by_size,
)

# The 64-bit golden ratio constant, used as the per-byte increment of a text's random stream.
STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text per lattice. Longer texts are sampled one window at a time.
WINDOW_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary as flat arrays. Pieces are UTF-8, and a space marks a word boundary."""

    spellings: np.ndarray
    spelling_offsets: np.ndarray
    log_probabilities: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    # Entry ``a * 256 + b`` is true if any piece contains the adjacent bytes a and b.
    joins: np.ndarray
    # Trie transitions: entry i, ``parent * 256 + byte``, leads to node i + 1, which may end a piece.
    transitions: np.ndarray
    piece_at_node: np.ndarray
    leading_space: bool


@dataclass(frozen=True)
class Lattice:
    """The pieces that can end at each byte, with their cumulative posterior probabilities."""

    first_edge: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    shares: np.ndarray


def _matches(
    vocabulary: Vocabulary, data: np.ndarray, is_start: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return vocabulary matches as (length, last byte positions, piece ids), longest first."""
    trie = pd.Index(vocabulary.transitions)
    positions = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    matches = []
    is_covered = np.zeros(len(data), bool)
    while len(positions):
        nodes = trie.get_indexer(nodes * 256 + data[positions]) + 1
        pieces = vocabulary.piece_at_node[nodes]
        matched = np.flatnonzero(pieces >= 0)
        length = len(matches) + 1
        ends = positions[matched]
        pieces = pieces[matched]
        matches.append((length, ends, pieces))
        is_covered[
            ends[vocabulary.is_character[pieces]][:, None] - np.arange(length)
        ] = True
        active = np.flatnonzero((nodes > 0) & ~is_start[positions + 1])
        positions = positions[active] + 1
        nodes = nodes[active]
    unknown = np.flatnonzero(~is_covered)
    return [*reversed(matches), (1, unknown, vocabulary.byte_pieces[data[unknown]])]


def forward_filter(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, alpha: float
) -> Lattice:
    """Sum the weights of all segmentations of each prefix of the units ``data[offsets[i]:...]``."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    matches = _matches(vocabulary, data, is_start)
    degrees = np.bincount(
        np.concatenate([ends for _, ends, _ in matches]), minlength=len(data)
    )
    # Order edges by their end position within the unit, so each step reads a contiguous slice.
    nodes = np.flatnonzero(degrees)
    depths = concat_ranges(0, np.diff(offsets))[nodes]
    nodes = nodes[
        np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
    ]
    bounds = lengths_to_offsets(degrees[nodes])
    first_edge = np.zeros(len(data), np.int64)
    first_edge[nodes] = bounds[:-1]
    pieces, lengths, origins = np.empty((3, bounds[-1]), np.int32)
    next_edge, edge_groups = first_edge.copy(), []
    for length, ends, matched in matches:
        edges = next_edge[ends]
        next_edge[ends] = edges + 1
        pieces[edges], lengths[edges] = matched, length
        origins[edges] = np.where(is_start[ends - (length - 1)], -1, ends - length)
        edge_groups.append((ends, edges))

    # The extra last entry represents the empty prefix and is indexed by origin -1.
    forward = np.zeros(len(data) + 1)
    weights = (alpha * vocabulary.log_probabilities)[pieces]
    for low, high in pairwise(
        np.unique(lengths_to_offsets(np.bincount(depths))).tolist()
    ):
        step = slice(bounds[low], bounds[high])
        weights[step] += forward[origins[step]]
        forward[nodes[low:high]] = np.logaddexp.reduceat(
            weights[: step.stop], bounds[low:high]
        )

    cumulative = np.zeros(len(data))
    for ends, edges in edge_groups:
        weights[edges] = cumulative[ends] = cumulative[ends] + np.exp(
            weights[edges] - forward[ends]
        )
    weights[bounds[1:] - 1] = 1.0
    return Lattice(first_edge, pieces, lengths, weights)


def _find_unit_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of the character boundaries shared by all segmentations."""
    is_boundary = np.ones(len(data) + 1, bool)
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary[1:-1] = ~vocabulary.joins[pairs] & (data[1:] & 0xC0 != 0x80)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _sample_backward(
    lattice: Lattice,
    nodes: np.ndarray,
    cuts: np.ndarray,
    streams: np.ndarray,
    sampled: np.ndarray,
) -> None:
    """Sample each unit backwards, writing each piece id to ``sampled`` at the piece's last byte."""
    positions, starts = cuts[1:] - 1, cuts[:-1]
    while len(positions):
        draws = (
            splitmix64(streams + positions.view(np.uint64) * STREAM_STEP) >> 11
        ) * 2.0**-53
        edges = lattice.first_edge[nodes]
        (pending,) = (draws >= lattice.shares[edges]).nonzero()
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            pending = pending[draws[pending] >= lattice.shares[next_edges]]
        sampled[positions], lengths = lattice.pieces[edges], lattice.lengths[edges]
        positions = positions - lengths
        nodes = nodes - lengths
        (active,) = (positions >= starts).nonzero()
        positions = positions[active]
        nodes = nodes[active]
        starts = starts[active]
        streams = streams[active]


def sample_segmentations(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text and return the flattened piece ids and per-text offsets.

    The random number for a piece depends only on the text's seed and the byte where it ends.
    """
    data, offsets = to_byte_buffer(texts)
    boundaries = _find_unit_boundaries(vocabulary, data, offsets)
    streams = seeds - offsets[:-1].view(np.uint64) * STREAM_STEP
    streams = np.repeat(streams, np.diff(np.searchsorted(boundaries, offsets)))
    sampled = np.full(len(data), -1, np.int32)
    for window in slice_by_size(np.diff(boundaries), WINDOW_BYTES):
        window_boundaries = boundaries[window.start : window.stop + 1]
        units = from_byte_buffer(data, window_boundaries).dictionary_encode()
        distinct_data, distinct_offsets = to_byte_buffer(units.dictionary)
        lattice = forward_filter(vocabulary, distinct_data, distinct_offsets, alpha)
        nodes = distinct_offsets[1:][units.indices.to_numpy()] - 1
        _sample_backward(lattice, nodes, window_boundaries, streams[window], sampled)
    ends = np.flatnonzero(sampled >= 0)
    return sampled[ends], np.searchsorted(ends, offsets)
