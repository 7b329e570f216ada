"""Salted join of rows to per-point results, for skewed data where many rows share one point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.draws import random_long
from cohortwise.runtime import parallelism

# At this minimum support, the frequent-items sketch returns at most 200 hot keys.
HOT_KEY_MIN_FRACTION = 0.005


class HotKeys:
    """The most frequent value combinations of the numeric ``columns``, detected in one scan."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self.columns = list(columns)
        hashed_df = rows.select(self._hash().alias("point"))
        (self.hashes,) = hashed_df.freqItems(["point"], HOT_KEY_MIN_FRACTION).first()

    def _hash(self) -> Column:
        return F.xxhash64(*(F.col(name).cast("double") for name in self.columns))

    def left_join(
        self, rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left join on ``columns``, salting hot-key rows by ``keys`` to spread them across all cores."""
        n_salts = F.when(self._hash().isin(self.hashes), parallelism(rows)).otherwise(1)
        salted_df = rows.withColumn(
            "_salt", F.pmod(random_long("salt", 0, *keys), n_salts)
        )
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.columns, "_salt"], "left").drop(
            "_salt"
        )
