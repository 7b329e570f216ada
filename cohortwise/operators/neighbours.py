"""Nearest neighbours among the rows of one table, by unscaled Euclidean distance.

The features must be finite. Neighbours are ranked by squared distance to six decimals, then by
key. Another row at the same point is a neighbour at distance 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.search import NeighbourSearch, limit_rows_per_point
from cohortwise.operators.skew import HotKeys
from cohortwise.runtime import run_concurrently


def get_key_struct(row: Column, keys: Sequence[str]) -> Column:
    """Extract the key fields of a row struct into a new struct."""
    return F.struct(*(row[key].alias(key) for key in keys))


def _select_candidates(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], k: int
) -> DataFrame:
    cast_df = df.withColumns({name: F.col(name).cast("double") for name in features})
    return limit_rows_per_point(cast_df, features, keys, k).withColumn(
        "space", F.lit(0)
    )


def _exclude_self_match(matches_col: str, keys: Sequence[str]) -> Column:
    return F.filter(
        matches_col,
        lambda match: get_key_struct(match["neighbour"], keys) != F.struct(*keys),
    )


class NeighbourIndex:
    """Index of the nearest rows to each distinct point in a table.

    Each point is searched only once, regardless of how many rows share it.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        k: int,
        approximate: bool = False,
    ):
        self.keys = keys
        self.features = features
        self.k = k
        # Request k + 1 neighbours to allow for the self-match.
        search = NeighbourSearch(
            features, keys, [features], k + 1, approximate=approximate
        )
        candidates, self.hot_points = run_concurrently(
            df.sparkSession,
            lambda: _select_candidates(df, keys, features, search.k),
            lambda: HotKeys(df, features),
        )
        points = candidates.where(F.col("_place") == 1).select("space", *features)
        self.lists = search.run(points, candidates).select(
            *features, F.slice("matches", 1, search.k).alias("_matches")
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add ``neighbours``: each row's ``k`` nearest other rows, nearest first.

        ``df`` must contain rows of the indexed table. Each entry holds the full ``neighbour`` row
        and its ``distance``.
        """

        def to_entry(match: Column) -> Column:
            distance = F.sqrt(match["squared"]).alias("distance")
            return F.struct(match["neighbour"].alias("neighbour"), distance)

        neighbours = F.slice(_exclude_self_match("_matches", self.keys), 1, self.k)
        matched_df = self.hot_points.left_join(df, self.lists, self.keys)
        return matched_df.select(
            *df.columns, F.transform(neighbours, to_entry).alias("neighbours")
        )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    k: int,
    approximate: bool = False,
) -> DataFrame:
    """Add each row's ``k`` nearest other rows. See :meth:`NeighbourIndex.look_up`."""
    return NeighbourIndex(df, keys, features, k, approximate).look_up(df)


def mutual_neighbours(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the pairs of mutual nearest neighbours, with their ``distance``.

    Each pair's rows are returned as the structs ``first`` and ``second``, ordered by key.
    """
    # Only the first two rows at a point can be a nearest neighbour, so the rest need no probe.
    candidates = _select_candidates(df, keys, features, 2).drop("_place")
    nearest_match = F.get(_exclude_self_match("matches", keys), 0)
    row = F.struct(*keys, *df.drop(*keys).columns)
    neighbour = F.col("_closest.neighbour")
    # Check both directions, since a count would mistake a duplicate row for a mutual pair.
    is_mutual = (F.bool_or(row < neighbour) & F.bool_or(row > neighbour)).alias(
        "is_mutual"
    )
    return (
        NeighbourSearch(features, keys, [features], 2)
        .run(candidates, candidates)
        .withColumn("_closest", nearest_match)
        .groupBy(
            F.least(row, neighbour).alias("first"),
            F.greatest(row, neighbour).alias("second"),
        )
        .agg(is_mutual, F.sqrt(F.max("_closest.squared")).alias("distance"))
        .where("is_mutual")
        .drop("is_mutual")
    )
