"""Nearest-donor search for missing values, using the columns observed in both rows.

The distance is Euclidean among donors with the same missingness pattern, so each donor pattern is
searched separately, and a recipient probes every pattern that can supply one of its missing values.
Recipients are shuffled to large donor groups; small groups with many recipients are broadcast.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.gaps import finite_or_null, null_to_nan
from cohortwise.operators import cells, rare_donors
from cohortwise.operators.neighbours import get_key_struct
from cohortwise.operators.search import NeighbourSearch, limit_rows_per_point
from cohortwise.operators.skew import HotKeys
from cohortwise.runtime import collect_bounded, run_concurrently, materialise, spread

# Every recipient missingness pattern is paired with every donor pattern. This limit covers all
# patterns of eight columns.
MAX_MISSING_PATTERNS = 256

# Minimum recipient-to-donor ratio at which a group is worth broadcasting.
_RECIPIENTS_PER_RARE_DONOR = 8


class DonorGroup(NamedTuple):
    """Donors with pattern ``offer``, partitioned on ``axes`` for the recipient patterns ``needs``.

    All of these are bitmasks of observed columns.
    """

    offer: int
    axes: int
    needs: list[int]


def _observed_bitmask(point_cols: Sequence[str]) -> Column:
    bits = (
        f"if(isnan(`{name}`), 0L, {1 << bit}L)" for bit, name in enumerate(point_cols)
    )
    return F.expr(" + ".join(bits))


def _count_patterns(df: DataFrame, point_cols: Sequence[str]) -> dict[int, int]:
    counts = df.groupBy(_observed_bitmask(point_cols)).count()
    return dict(
        sorted(collect_bounded(counts, MAX_MISSING_PATTERNS, "patterns of gaps"))
    )


def plan_donor_groups(
    recipient_counts: Mapping[int, int],
    donor_counts: Mapping[int, int],
    target_bits: int,
) -> Iterator[DonorGroup]:
    """Plan how to partition the donors, given the row count of each missingness pattern.

    A recipient that is missing an axis must probe every cell along it. When those probes would
    outnumber the donors, it is cheaper to partition a copy of the donors on the shared axes only.
    """
    for donor_mask, n_donors in donor_counts.items():
        recipient_masks = [
            mask
            for mask in recipient_counts
            if mask & donor_mask and donor_mask & ~mask & target_bits
        ]
        shared_counts = Counter()
        for mask in recipient_masks:
            shared_counts[mask & donor_mask] += recipient_counts[mask]
        n_cells = min(max(n_donors / cells.MIN_CELL_ROWS, 1), cells.MAX_CELLS)
        masks_by_axes: dict[int, list[int]] = {}
        for mask in recipient_masks:
            shared = mask & donor_mask
            n_probes = shared_counts[shared] * n_cells ** (
                1 - shared.bit_count() / donor_mask.bit_count()
            )
            masks_by_axes.setdefault(
                shared if n_probes > n_donors else donor_mask, []
            ).append(mask)
        yield from (
            DonorGroup(donor_mask, axes, masks) for axes, masks in masks_by_axes.items()
        )


def _select_broadcast_groups(
    groups: Sequence[DonorGroup],
    recipient_counts: Mapping[int, int],
    sizes: Mapping[int, int],
) -> dict[int, DonorGroup]:
    """Select groups to broadcast, keyed by space, in descending recipient-to-donor ratio."""
    ratios = {
        space: sum(map(recipient_counts.get, groups[space].needs)) / n
        for space, n in sizes.items()
    }
    broadcast_groups = {}
    capacity = rare_donors.MAX_DONORS
    for space in sorted(ratios, key=lambda space: (-ratios[space], space)):
        if ratios[space] >= _RECIPIENTS_PER_RARE_DONOR and sizes[space] <= capacity:
            broadcast_groups[space], capacity = groups[space], capacity - sizes[space]
    return broadcast_groups


def _replicate_to_spaces(
    df: DataFrame, point_cols: Sequence[str], patterns_by_space: Sequence[list[int]]
) -> DataFrame:
    """Replicate each row to every ``space`` that lists the row's missingness pattern."""
    routes = {0: []}
    for space, patterns in enumerate(patterns_by_space):
        for pattern in patterns:
            routes.setdefault(pattern, []).append(str(space))
    entries = (
        f"{pattern}L, array({', '.join(spaces)})" for pattern, spaces in routes.items()
    )
    lookup = F.expr(f"map({', '.join(entries)})").cast("map<bigint, array<int>>")
    return df.withColumn(
        "space", F.explode(F.try_element_at(lookup, _observed_bitmask(point_cols)))
    )


def _masked_coordinate(name: str, spaces: Sequence[cells.Space]) -> Column:
    """Return the coordinate, or null in search spaces that do not use it."""
    space_ids = [space for space, axes in enumerate(spaces) if name in axes]
    return F.when(F.col("space").isin(space_ids), F.col(name))


def _top_k_donors(target: str, keys: Sequence[str], k: int) -> Column:
    """Return the first ``k`` ``matches`` with ``target`` observed, if the point is missing it."""
    coordinate = f"_{target}"

    def to_donor_entry(match: Column) -> Column:
        return F.struct(
            get_key_struct(match["neighbour"], keys).alias("donor"),
            match["neighbour"][coordinate].alias("value"),
            match["squared"].alias("mean_square"),
        )

    eligible = F.filter(
        "matches", lambda match: ~F.isnan(match["neighbour"][coordinate])
    )
    return F.when(
        F.isnan(coordinate), F.transform(F.slice(eligible, 1, k), to_donor_entry)
    )


def _search_donors(
    recipients: DataFrame,
    donors: DataFrame,
    keys: Sequence[str],
    target_bits: int,
    k: int,
    approximate: bool,
) -> DataFrame:
    """Return each distinct recipient point with its ``matches`` from all eligible donor groups."""
    point_cols = recipients.columns

    def deduplicate_recipients() -> tuple[DataFrame, dict[int, int]]:
        distinct_df = materialise(recipients.distinct())
        return distinct_df, _count_patterns(distinct_df, point_cols)

    (points, recipient_counts), donor_counts = run_concurrently(
        recipients.sparkSession,
        deduplicate_recipients,
        lambda: _count_patterns(donors, point_cols),
    )
    # Cells are assigned to partitions round-robin, so this order spreads out the busiest cells.
    groups = sorted(
        plan_donor_groups(recipient_counts, donor_counts, target_bits),
        key=lambda group: sum(map(recipient_counts.get, group.needs))
        / donor_counts[group.offer],
    )
    spaces = [
        [x for bit, x in enumerate(point_cols) if group.axes >> bit & 1]
        for group in groups
    ]
    candidates = limit_rows_per_point(
        _replicate_to_spaces(donors, point_cols, [[group.offer] for group in groups]),
        ["space", *(_masked_coordinate(name, spaces) for name in point_cols)],
        keys,
        k,
    )
    search = NeighbourSearch(
        point_cols, keys, spaces, k, averaged=True, approximate=approximate
    )
    broadcast_groups = _select_broadcast_groups(
        groups, recipient_counts, dict(candidates.groupBy("space").count().collect())
    )
    shuffle_patterns = [
        [] if space in broadcast_groups else group.needs
        for space, group in enumerate(groups)
    ]
    points = spread(points, *point_cols)
    is_broadcast = F.col("space").isin(list(broadcast_groups))
    matched_df = search.run(
        _replicate_to_spaces(points, point_cols, shuffle_patterns),
        candidates.where(~is_broadcast),
    )
    if not broadcast_groups:
        return matched_df
    unmatched_df = points.where(
        ~_observed_bitmask(point_cols).isin(sorted(set().union(*shuffle_patterns)))
    )
    broadcast_matches = rare_donors.match_broadcast_donors(
        candidates.where(is_broadcast), keys, point_cols, broadcast_groups, k
    )
    all_matches = F.sort_array(
        F.concat(F.coalesce("matches", F.array()), broadcast_matches)
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).withColumn(
        "matches", all_matches
    )


def with_donors(
    recipients: DataFrame,
    donors: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    targets: Sequence[str],
    k: int,
    approximate: bool = False,
) -> DataFrame:
    """Add ``donors``: a map from each missing column in ``targets`` to its ``k`` nearest donors.

    A donor must have a value for the missing column and share at least one observed column of
    ``columns`` with the recipient. Donors are ranked by the unscaled mean squared difference over
    the shared columns, to six decimals, and then by their ``keys``. Each entry holds those keys as
    ``donor``, the donor's ``value`` and the ``mean_square``. Columns without donors are omitted
    from the map, and the map is null for a row with no entries.

    Recipients are deduplicated by value, so each distinct point is searched only once.
    """
    if invalid_targets := [name for name in targets if name not in columns]:
        raise ValueError(
            f"not among the distance columns: {', '.join(invalid_targets)}"
        )
    # Encode missing values as NaN, which unlike null matches itself in a join key.
    coordinates = {
        f"_{name}": null_to_nan(finite_or_null(F.col(name))) for name in columns
    }
    point_cols = list(coordinates)
    target_bits = sum(1 << columns.index(name) for name in targets)
    has_missing = _observed_bitmask(point_cols).bitwiseAND(target_bits) != target_bits
    encoded_df = recipients.withColumns(coordinates)
    incomplete_df = encoded_df.where(has_missing)
    complete_df = encoded_df.where(~has_missing)
    donor_points = donors.withColumns(coordinates).select(*keys, *point_cols)
    matched_df, hot_points = run_concurrently(
        recipients.sparkSession,
        lambda: _search_donors(
            incomplete_df.select(point_cols),
            donor_points,
            keys,
            target_bits,
            k,
            approximate,
        ),
        lambda: HotKeys(incomplete_df, point_cols),
    )

    donor_lists = F.array(*(_top_k_donors(name, keys, k) for name in targets))
    by_target = F.map_from_arrays(F.lit(list(targets)), donor_lists)
    donor_map = F.map_filter(by_target, lambda _, entries: F.size(entries) > 0).alias(
        "donors"
    )
    id_cols = keys if set(keys) <= set(recipients.columns) else recipients.columns
    joined_df = hot_points.left_join(
        incomplete_df, matched_df.select(*point_cols, donor_map), id_cols
    )
    return joined_df.unionByName(complete_df, allowMissingColumns=True).drop(
        *point_cols
    )
