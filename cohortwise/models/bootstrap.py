"""Deterministic Poisson bootstrap of deduplicated rows, based on a hash of seed, tree and row."""

from collections.abc import Iterable, Iterator

import numpy as np

from cohortwise.models.blocks import Block

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Most rows have a low weight and are sampled from a lookup table indexed by leading hash bits.
_TABLE_BITS = 16
_TABLE_WEIGHTS = 32

# Batch size that keeps intermediate arrays in the CPU cache.
_BATCH_ROWS = 16_000


def row_slices(size: int) -> list[slice]:
    """Return slices that split ``size`` rows into batches."""
    return [slice(start, start + _BATCH_ROWS) for start in range(0, size, _BATCH_ROWS)]


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _poisson_cdf(mean: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the support and CDF of a Poisson distribution, with negligible tails truncated."""
    half_width = int(8 * mean**0.5) + 8
    support = np.arange(max(mean - half_width, 0), mean + half_width)
    log_weights = np.cumsum(np.log(mean / np.maximum(support, 1)))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return support, cumulative / cumulative[-1]


def _poisson_lookup_table(max_weight: int) -> np.ndarray:
    """Build a table of Poisson draws indexed by weight and leading hash bits.

    Entries are -1 where more bits are needed, and in the extra row for ``max_weight + 1``.
    """
    table = np.full((max_weight + 2, 2**_TABLE_BITS), -1, np.int8)
    edges = np.linspace(0, 1, 2**_TABLE_BITS + 1)
    table[1] = np.searchsorted(_poisson_cdf(1)[1], (edges[:-1] + edges[1:]) / 2)
    for mean in range(2, max_weight + 1):
        support, cdf = _poisson_cdf(mean)
        quantiles = support[np.searchsorted(cdf, edges)]
        table[mean] = np.where(quantiles[:-1] == quantiles[1:], quantiles[1:], -1)
    return table


def bootstrap_counts(
    block: Block, seed: int, trees: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield each tree's per-row sample counts, drawn from a Poisson with the row weight as mean."""
    hashes = np.zeros(len(block.labels), np.uint64)
    for column in (*block.values, block.labels):
        hashes = _splitmix64(hashes + _GOLDEN_GAMMA + column.astype(np.uint64))
    means = np.union1d(block.weights, [1]).astype(np.int64).tolist()
    table = _poisson_lookup_table(min(means[-1], _TABLE_WEIGHTS))
    offsets = np.minimum(block.weights, len(table) - 1).astype(np.int32) << _TABLE_BITS

    # Encode (mean, probability) as a complex number, so one binary search inverts all the CDFs.
    supports, cdfs = zip(*map(_poisson_cdf, means))
    cdf_keys = np.concatenate([mean + 1j * cdf for mean, cdf in zip(means, cdfs)])
    supports = np.concatenate(supports)
    for tree_id in trees:
        salt = np.random.SeedSequence([seed, tree_id]).generate_state(1, np.uint64)
        counts = np.empty(len(hashes), np.int64)
        for rows in row_slices(len(hashes)):
            bits = _splitmix64(hashes[rows] + salt)
            counts[rows] = table.take(
                offsets[rows] + (bits >> 64 - _TABLE_BITS).view(np.int64)
            )
            misses = np.flatnonzero(counts[rows] < 0)
            search_keys = block.weights[rows][misses] + 1j * (
                ((bits[misses] >> 12) + 0.5) * 2.0**-52
            )
            counts[rows][misses] = supports[np.searchsorted(cdf_keys, search_keys)]
        yield counts
