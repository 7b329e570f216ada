"""Near-duplicate detection by SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.components import connected_components
from cohortwise.llm.frames import column, row_key, lookup_rows_by_key, salted_join
from cohortwise.llm.popcount_grid import PopcountSpace, find_links_within_radius
from cohortwise.runtime import materialise

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 60_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, as a long.

    The text is lower-cased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in
    more than half of the XXH64 hashes of the space-joined shingles, including duplicates. A text
    with fewer than ``shingle_words`` words forms a single shingle. Null, empty and blank texts have
    fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(value.as_py() or b"", shingle_words) for value in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def _fingerprint_documents(
    docs: DataFrame, id_column: str, text: str, shingle_words: int
) -> DataFrame:
    """Fingerprint the texts in a single pass, so later steps shuffle only keys and fingerprints."""
    return materialise(
        docs.select(
            column(id_column).alias("id"),
            row_key(id_column, text).alias("row_key"),
            fingerprint(column(text), shingle_words).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, space: PopcountSpace) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and cluster ``root``."""
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "row_key")
    distinct = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(find_links_within_radius(distinct, space))
    return distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    segment_bits: int = 2,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Clusters are connected components, with an edge between fingerprints whose Hamming distance is
    at most ``max_distance``. Fingerprints are deduplicated first, so exact duplicates add no search
    cost.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other. Duplicate rows
    are preserved. Rows with a null id are clustered as usual, and a cluster with only null ids has
    a null ``component_id``. Other columns are ignored. Empty input produces empty output.
    """
    fingerprints = _fingerprint_documents(docs, id_column, text, shingle_words)
    clusters = materialise(
        _cluster_fingerprints(fingerprints, PopcountSpace(max_distance, segment_bits))
    )
    component_ids = clusters.groupBy("root").agg(
        F.min("first.id").alias("component_id")
    )
    labelled = salted_join(
        clusters.drop("first"), component_ids, ["root"], F.col("fingerprint")
    )
    rows = salted_join(
        fingerprints, labelled.drop("root"), ["fingerprint"], F.col("row_key")
    )
    return rows.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    segment_bits: int = 2,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `near_duplicate_groups` cluster.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the
    row. Null, empty and blank texts fall into one cluster. Empty input produces empty output.
    """
    fingerprints = _fingerprint_documents(docs, id_column, text, shingle_words)
    clusters = _cluster_fingerprints(
        fingerprints, PopcountSpace(max_distance, segment_bits)
    )
    keys_to_keep = clusters.groupBy("root").agg(
        F.min("first")["row_key"].alias("row_key")
    )
    return lookup_rows_by_key(docs, row_key(id_column, text), keys_to_keep.drop("root"))
