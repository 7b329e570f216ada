"""A quality classifier: a factorisation machine on hashed words, text structure and metadata."""

import math
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortwise.llm.arrays import lengths_to_offsets, slice_by_size
from cohortwise.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
    sigmoid,
)
from cohortwise.llm.frames import column

# Byte classes whose relative frequencies in a text are used as structure statistics.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~",
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
BYTE_CLASS_MATRIX = np.array(
    [[byte in chars for byte in range(256)] for chars in BYTE_CLASSES], float
)
# Feature vector layout: statistics, then metadata buckets, then word buckets.
NUM_STATISTICS = len(BYTE_CLASSES) + 9
METADATA_BUCKETS = 1 << 10
WORD_BUCKETS = 1 << 15
NUM_FEATURES = NUM_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS
MAX_RANK = 128
MAX_Z_SCORE = 4.0
# L2 norm of the word feature vector, independent of document length.
WORD_NORM = 4.0
BATCH_BYTES = 1 << 20

# Column names or column expressions.
Metadata = Sequence[str | Column]


def _extract_features(
    text: bytes, metadata: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature indices and values for one document."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    buckets, counts = np.unique(hashes % WORD_BUCKETS, return_counts=True)
    trigrams = np.sort(hashes[:-2] * 961 + hashes[1:-1] * 31 + hashes[2:])
    class_counts = BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    statistics = [
        math.log(n_words),
        math.log(n_words / n_lines),
        math.log1p(lengths.sum() / n_words),
        np.count_nonzero(lengths <= 3) / n_words,
        len(buckets) / n_words,
        counts.max(initial=0) / n_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith(b".") for line in lines) / n_lines,
    ]
    indices = [
        np.arange(NUM_STATISTICS),
        metadata,
        buckets + (NUM_STATISTICS + METADATA_BUCKETS),
    ]
    values = [
        np.sqrt(class_counts / max(len(text), 1)),
        statistics,
        [1.0] * len(metadata),
        WORD_NORM * np.sqrt(counts / n_words),
    ]
    return np.concatenate(indices).astype(np.int32), np.concatenate(
        values, dtype=np.float32
    )


def _extract_feature_batches(
    texts: pa.Array, metadata: pa.Array
) -> Iterator[SparseRows]:
    sizes = pc.binary_length(texts).to_numpy() + NUM_STATISTICS
    for chunk in slice_by_size(sizes, BATCH_BYTES):
        rows = map(
            _extract_features, texts[chunk].to_pylist(), metadata[chunk].to_pylist()
        )
        features, values = zip(*rows, strict=True)
        offsets = lengths_to_offsets(np.array([len(indices) for indices in features]))
        yield SparseRows(offsets, np.concatenate(features), np.concatenate(values))


def _input_columns(
    docs: DataFrame, text: str, metadata: Metadata
) -> tuple[Column, Column]:
    """Return the binary text and hashed metadata features. Numbers are binned on a log2 scale."""

    def hash_feature(position: int, col_or_name: str | Column) -> Column:
        value = column(col_or_name) if isinstance(col_or_name, str) else col_or_name
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            number = value.cast("double")
            value = F.signum(number) * F.floor(F.log2(F.abs(number) + 1))
        bucket = F.pmod(
            F.xxhash64(F.lit(position), value.cast("string")), F.lit(METADATA_BUCKETS)
        )
        return bucket + NUM_STATISTICS

    features = F.array(*starmap(hash_feature, enumerate(metadata))).cast("array<int>")
    return F.coalesce(column(text), F.lit("")).cast("binary"), features


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.offsets[:-1, None] + np.arange(NUM_STATISTICS)


def _standardise(rows: SparseRows, mean: np.ndarray, std: np.ndarray) -> SparseRows:
    indices = _statistic_indices(rows)
    values = rows.values.copy()
    z_scores = np.clip((values[indices] - mean) / std, -MAX_Z_SCORE, MAX_Z_SCORE)
    values[indices] = z_scores / 2
    return SparseRows(rows.offsets, rows.features, values)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with a fixed size of 4 * NUM_FEATURES * (rank + 1) bytes, up to 17 MB."""

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: Metadata

    def score(self, docs: DataFrame, text: str = "text") -> Column:
        """Return a column with the probability of label 1 for each row of ``docs``."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (vars(self.machine), self.centre, self.spread)
        )

        @F.arrow_udf("double")
        def quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            parameters, mean, std = broadcast_model.value
            machine = FactorisationMachine(**parameters)
            batches = (
                _standardise(rows, mean, std)
                for rows in _extract_feature_batches(texts, metadata)
            )
            return pa.array(
                sigmoid(np.concatenate([[], *map(machine.margins, batches)]))
            )

        return quality(*_input_columns(docs, text, self.metadata))


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> pa.Table:
    """Collect features for at most ``max_rows`` labelled documents, ordered by a hash of the id."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for rows in _extract_feature_batches(batch["text"], batch["metadata"]):
                chunk = batch.slice(start, len(rows.offsets) - 1).select(
                    ["draw", "digest", "label"]
                )
                start += chunk.num_rows
                for name, data in (
                    ("features", rows.features),
                    ("values", rows.values),
                ):
                    chunk = chunk.append_column(
                        name, pa.ListArray.from_arrays(rows.offsets, data)
                    )
                yield chunk

    sampled_labels = (
        labels.where("label in (0, 1)")
        .groupBy("id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("id"), "id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(seed), "id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    schema = (
        "draw long, digest long, label int, features array<int>, values array<float>"
    )
    featurised = (
        docs.join(F.broadcast(sampled_labels), "id")
        .withColumn("digest", F.xxhash64("text", "metadata"))
        .mapInArrow(featurise, schema)
    )
    row = F.min_by(F.struct("label", "features", "values"), "digest")
    deduplicated = (
        featurised.groupBy("draw").agg(row.alias("row")).select("draw", "row.*")
    )
    return deduplicated.toArrow().sort_by("draw")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    metadata: Metadata = (),
    max_training_rows: int = 10_000,
    rank: int = 8,
    steps: int = 600,
    l1: float = 0.06,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality classifier on the documents whose ``label`` in ``labels`` is 0 or 1.

    At most ``max_training_rows`` labelled documents are sampled by id hash and collected to the
    driver, at 8 bytes per distinct word. Only the text and the ``metadata`` columns are inputs.

    Null ids and labels other than 0 and 1 are skipped. Ids are deduplicated, keeping the lowest
    label. If there are no negative examples (label 0), as with empty input, every score is 1.
    """
    if not 1 <= rank <= MAX_RANK or steps < 1:
        raise ValueError(
            f"the rank runs from 1 to {MAX_RANK}, and a fit takes at least one step"
        )
    sample = _collect_training_sample(
        docs.select(column(id_column), *_input_columns(docs, text, metadata)).toDF(
            "id", "text", "metadata"
        ),
        labels.select(column(id_column), column(label)).toDF("id", "label"),
        max_training_rows,
        seed,
    )
    rows = SparseRows(
        lengths_to_offsets(pc.list_value_length(sample["features"]).to_numpy()),
        pc.list_flatten(sample["features"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
    )
    statistics = (
        rows.values[_statistic_indices(rows)]
        if len(sample)
        else np.zeros((1, NUM_STATISTICS))
    )
    mean = statistics.mean(axis=0)
    std = np.maximum(statistics.std(axis=0), 0.02)
    rows = _standardise(rows, mean, std)
    machine = fit_factorisation_machine(
        rows, sample["label"].to_numpy(), NUM_FEATURES, rank, steps, l1, seed
    )
    return QualityModel(machine, mean, std, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) in a single scan.

    Texts are not truncated. Null text is scored as empty, and null metadata is its own category.
    Duplicate rows get equal scores. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", model.score(docs, text))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, with the schema unchanged."""
    return docs.where(model.score(docs, text) >= threshold)
