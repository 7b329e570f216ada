"""Mix sources to target weights with a golden-ratio schedule, using only DataFrame operations.

Each source's documents are shuffled once per pass and concatenated into a word stream, which is
split into fixed-size blocks. The mix is a sequence of *slots*. Slot i is assigned the point
``frac(i / golden ratio)``, which the cumulative weights map to a source, and a source's n-th slot
holds its n-th block. This keeps every contiguous range of the mix close to the target weights.

Unpartitioned windows are only used on DataFrames with one row per source.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.frames import (
    HASH_BUCKET_BITS,
    column,
    constant,
    hash_bucket,
    row_key,
    lookup_rows_by_key,
    running_total,
    salted_join,
    word_count,
)
from cohortwise.runtime import materialise

# Number of bins for the range join between points and source intervals.
CELLS = 1 << 16

WeightFunction = Callable[[Column, Column], Column]


def repeating_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights cyclically to the sources, sorted by code point with nulls last."""
    return lambda _, index: constant(list(weights), "array<double>")[
        index % len(weights)
    ]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name. Unlisted and null sources get ``default``."""
    return lambda source, _: F.coalesce(
        F.try_element_at(constant(dict(weights), "map<string,double>"), source),
        F.lit(default),
    )


def golden_stride(slots: int) -> int:
    """Return a stride near ``slots / golden ratio`` that is coprime with ``slots``.

    Its multiples visit each point once, so rounding to this lattice gives every source its exact
    slot count. The nearby stride with the smallest sum of partial quotients is chosen, because
    they bound the discrepancy.
    """

    def sum_quotients(stride: int) -> int:
        a, b, total = slots, stride, 0
        while b:
            a, b, total = b, a % b, total + a // b
        return total

    ideal = (math.isqrt(5 * slots * slots) - slots) // 2
    radius = min(slots // 8 + 2, 256)
    nearby = sorted(
        range(max(ideal - radius, 1), ideal + radius + 1), key=lambda s: abs(s - ideal)
    )
    return min(
        (s for s in nearby if math.gcd(s, slots) == 1), key=sum_quotients, default=1
    )


def _compute_source_targets(
    rows: DataFrame,
    weights: WeightFunction,
    volume: float,
    max_passes: int,
    block_words: int,
) -> DataFrame:
    """Return one row per source with its target word count and interval of ``blocks`` points."""
    all_sources = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = (
        rows.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("source_key.name"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn(
            "weight",
            F.greatest(weights(F.col("source"), F.col("source_no")), F.lit(0.0)),
        )
        .withColumn("cap", F.col("source_size") * max_passes)
    )
    # Water-filling: sources reach their caps in this order. Assuming all preceding sources are
    # capped gives a lower bound on words per unit of weight; the largest bound is the true level.
    cap_order = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source_no"
    )
    capped = F.sum("cap").over(
        cap_order.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("cap")
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(
            F.try_divide("cap", "weight").desc_nulls_first(), F.desc("source_no")
        )
    )
    bound = F.try_divide(
        F.sum("source_size").over(all_sources) * volume - capped, uncapped_weight
    )
    level = F.coalesce(F.max("bound").over(all_sources), F.lit(0.0))
    return (
        sources.withColumn("bound", bound)
        .withColumn(
            "target", F.least(F.col("cap").cast("double"), level * F.col("weight"))
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}"))
        .withColumn("first_point", F.sum("blocks").over(by_name) - F.col("blocks"))
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Map each ``slot`` to a ``source_no`` and a ``block``, its rank within that source."""
    slots = sources.agg(F.sum("blocks")).first()[0] or 0
    width = slots // CELLS + 1
    point = (
        f"bigint(cast(id as decimal(19)) * {golden_stride(slots)}L % {max(slots, 1)}L)"
    )
    points = sources.sparkSession.range(slots).selectExpr(
        "id as slot", f"{point} as point"
    )
    cells = f"explode(sequence(first_point div {width}, (first_point + blocks - 1) div {width}))"
    intervals = sources.where("blocks > 0").selectExpr(
        "source_no", "first_point", "blocks", f"{cells} as cell"
    )
    slot_sources = (
        points.withColumn("cell", F.expr(f"point div {width}"))
        .join(intervals, "cell")
        .where("point >= first_point and point < first_point + blocks")
        .select("slot", "source_no")
    )
    slot_bucket = F.expr(f"slot div {(slots >> HASH_BUCKET_BITS) + 1}")
    return running_total(
        slot_sources, ["source_no"], ["slot"], slot_bucket, F.lit(1), "block"
    )


def _expand_document_passes(rows: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and pass, with its word range in the source's stream."""
    passes = F.expr("sequence(0, int((quota - 1) div source_size))")
    shuffled = (
        rows.where("size > 0 and quota > 0")
        .withColumn("pass_no", F.explode(passes))
        .withColumn("draw", F.xxhash64(F.lit(seed), "pass_no", "row_key"))
    )
    keys = ["source_no", "pass_no"]
    order = ["draw", "row_no"]
    return (
        running_total(
            shuffled, keys, order, hash_bucket(F.col("draw")), F.col("size"), "before"
        )
        .withColumn("start", F.expr("pass_no * source_size + before"))
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .where("start < stop")
    )


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. It stores only ids and counts; texts are joined on demand."""

    docs: DataFrame
    key: Column
    id_column: str
    rows: DataFrame
    parts: DataFrame

    def segments(self) -> DataFrame:
        """Return each document segment's position in the mix, as a ``slot`` and word ``offset``.

        A segment has length ``words`` and starts at the document's zero-based ``first_word``. All
        slots hold the same number of words, except the last slot of each source.
        """
        doc_id = F.col("id").alias(self.id_column)
        return self.parts.select(
            "slot", "offset", doc_id, "pass_no", "first_word", "words"
        )

    def usage(self) -> DataFrame:
        """Return each input row's id, ``size``, ``source_size``, ``target`` and words ``taken``."""
        words_taken = self.parts.groupBy("row_no").agg(F.sum("words").alias("taken"))
        return self.rows.join(words_taken, "row_no", "left").select(
            F.col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the full input rows, once for each pass that includes them.

        A document truncated by its source's target is included if at least half its words are used.
        """
        passes = self.parts.groupBy("row_no", "pass_no", "row_key", "size")
        selected = passes.agg(F.sum("words").alias("taken")).where("2 * taken >= size")
        return lookup_rows_by_key(self.docs, self.key, selected.select("row_key"))


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    volume: float = 1.0,
    max_passes: int = 2,
    block_words: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, split across sources by ``weights``.

    Each target is capped at ``max_passes`` times the source's size, and the excess is redistributed
    by weight. Each source meets its target to the nearest word. The plan depends on ``seed`` and
    the rows, not on their partitioning.

    Null is treated as a separate source. Null and blank texts contribute no words. Rows with null
    or duplicate ids are handled normally, and identical rows are interchangeable. Other columns
    are preserved by `MixPlan.documents`. Empty input produces an empty mix.
    """
    if volume < 0 or max_passes < 1 or block_words < 1:
        raise ValueError(
            "the volume may not be negative, and passes and blocks must be positive"
        )
    key = row_key(id_column, text_column, source_column)
    doc_sizes = materialise(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            column(id_column).alias("id"),
            key.alias("row_key"),
            F.struct(column(source_column).cast("string").alias("name")).alias(
                "source_key"
            ),
            word_count(column(text_column)).alias("size"),
        )
    )
    sources = materialise(
        _compute_source_targets(doc_sizes, weights, volume, max_passes, block_words)
    )
    lookup = sources.select("source_key", "source_no", "source_size", "target", "quota")
    rows = salted_join(doc_sizes, lookup, ["source_key"], F.col("row_no"))
    rows = materialise(rows.drop("source_key"))

    blocks = F.expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
    block_start = F.col("block") * block_words
    begin = F.greatest("start", block_start)
    end = F.least("stop", block_start + block_words)
    segment_columns = {
        "offset": begin - block_start,
        "first_word": begin - F.col("start"),
        "words": end - begin,
    }
    parts = (
        _expand_document_passes(rows, seed)
        .withColumn("block", F.explode(blocks))
        .withColumns(segment_columns)
    )
    return MixPlan(
        docs,
        key,
        id_column,
        rows,
        parts.join(_build_schedule(sources), ["source_no", "block"]),
    )
