"""DataFrame utilities that keep task sizes bounded under key skew."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.runtime import new_shared_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of salt buckets that each key's rows are distributed across.
SALT_BUCKETS = 1024
HASH_BUCKET_BITS = 12


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by name, escaping any special characters."""
    return F.col(_quote_identifier(name))


def constant(value: list | dict, schema: str) -> Column:
    """Build a nested literal, sending it to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def choose_by_hash(choices: Sequence[str], hash_value: Column) -> Column:
    """Select an element of ``choices`` (or a character, if it is a string) by hash."""
    return constant(list(choices), "array<string>")[
        F.pmod(hash_value, F.lit(len(choices)))
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an integer array by recursive doubling, in O(n log n)."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(steps, values, add_shifted)

    return let(numbers, scan)


def interleave(segments: Column, inserts: Column) -> Column:
    """Concatenate ``segments[0] + inserts[0] + segments[1] + ...``, exhausting both arrays."""
    return F.array_join(
        F.zip_with(segments, inserts, lambda a, b: F.concat_ws("", a, b)), ""
    )


def insert_end_offsets(segments: Column, inserts: Column) -> Column:
    """Return the character offset at which each insert ends in the output of `interleave`."""
    return prefix_sums(
        F.zip_with(segments, inserts, lambda a, b: F.length(F.concat_ws("", a, b)))
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back to enable column pruning."""
    path = new_shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``df`` to ``lookup`` (one row per key), salting the keys to avoid skew.

    The salt is derived from a hash of ``salt_by``. Each lookup row is replicated only to its key's
    non-empty salt buckets, so a key that occurs once needs only one copy.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(SALT_BUCKETS)).cast("int")
    )
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def hash_bucket(hash_value: Column) -> Column:
    """Return an order-preserving bucket id from the high bits of a 64-bit hash."""
    return F.shiftright(hash_value, 64 - HASH_BUCKET_BITS)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    slice_id: Column,
    amount: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``: the exclusive running sum of ``amount``, grouped by non-null ``keys``.

    ``slice_id`` must be non-decreasing in ``order_by`` order. Each slice is summed independently
    and offset by the totals of the preceding slices, so no task processes all rows for a key.
    ``df`` is scanned twice.
    """
    sliced = df.withColumns({"slice": slice_id, "amount": amount.cast("long")})
    preceding = (Window.unboundedPreceding, -1)
    amount_sum = F.sum("amount")
    key_window = Window.partitionBy(*keys).orderBy("slice").rowsBetween(*preceding)
    slice_window = (
        Window.partitionBy(*keys, "slice").orderBy(*order_by).rowsBetween(*preceding)
    )
    slice_offsets = (
        sliced.groupBy(*keys, "slice")
        .agg(F.sum("amount").alias("amount"))
        .select(
            *keys,
            "slice",
            F.coalesce(amount_sum.over(key_window), F.lit(0)).alias("shift")
        )
    )
    total = F.col("shift") + F.coalesce(amount_sum.over(slice_window), F.lit(0))
    joined = sliced.join(slice_offsets, [*keys, "slice"])
    return joined.withColumn(name, total).drop("slice", "amount", "shift")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null row key, using a content hash to distinguish null or duplicate ids."""
    names = [id_column, *content_columns]
    null_flags = [column(name).isNull() for name in names]
    return F.struct(
        F.xxhash64(column(id_column)).alias("id"),
        F.xxhash64(*map(column, names), *null_flags).alias("content"),
    )


def _with_fields(row: Column, updates: Mapping[str, Column]) -> Column:
    for name, value in updates.items():
        row = row.withField(_quote_identifier(name), value)
    return row.alias("row")


def pack_row(df: DataFrame, updates: Mapping[str, Column] | None = None) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return _with_fields(F.struct(*map(column, df.columns)), updates or {})


def unpack_row(df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing those in ``updates``."""
    return df.select(_with_fields(F.col("row"), updates)).select("row.*")


def lookup_rows_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Look up a ``df`` row for each ``row_key`` in ``keys_df``, adding the latter's other columns.

    Rows are deduplicated by key, keeping the one with the lowest JSON hash. Duplicates are pruned
    map-side before the shuffle.
    """
    packed = df.select(key.alias("row_key"), pack_row(df))
    rank = F.row_number().over(
        Window.partitionBy("row_key").orderBy(F.xxhash64(F.to_json("row")))
    )
    deduplicated = packed.withColumn("place", rank).where("place = 1").drop("place")
    extra_columns = {
        name: column(name) for name in keys_df.columns if name != "row_key"
    }
    return unpack_row(deduplicated.join(keys_df, "row_key"), extra_columns)
