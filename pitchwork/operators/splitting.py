"""Train, validation and test splits grouped by player to prevent leakage.

A player appears in many editions with nearly the same values, so splitting by row would let a model be tested
on players it was trained on. Each player is instead assigned to one split, ordered by a seeded hash of their id.
"""

import itertools
import logging
import math
from collections.abc import Collection
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from pitchwork.domain import GROUP, SPLITS, TARGET
from pitchwork.errors import (
    DataError,
    SettingsError,
    require_above,
    require_columns,
    require_integer,
)
from pitchwork.functions.numeric import nan_to_null
from pitchwork.functions.players import TARGET_MISSING, TRAINING_REJECT_REASON
from pitchwork.functions.sql import (
    any_of,
    array_of,
    case_when,
    first_match,
    literal,
    aliased_columns,
    quoted,
    struct_of,
)
from pitchwork.operators.populations import filter_usable_records, with_population
from pitchwork.operators.ranking import top_k, with_running_totals
from pitchwork.operators.skew import is_small, lookup_join
from pitchwork.session import run_concurrently
from pitchwork.sources.tables import stage_table

log = logging.getLogger(__name__)

# Each counting pass extends the digest prefix by this many hex digits, returning at most 16 ** 5 rows per boundary.
# Digests are uniformly distributed: one pass is enough for about 100,000 groups, and two for a hundred billion.
BUCKET_DIGITS = 5
DIGEST_DIGITS = 32
OUTCOMES = (*SPLITS, "missing_target", "rejected")

# (population, split), identifying the upper boundary of that split.
Boundary = tuple[str, str]


@dataclass(frozen=True)
class SplitRule:
    """Split settings. Shares apply to groups, not rows. Test is allocated first, then validation, both rounded up."""

    test_share: float = 0.15
    val_share: float = 0.15
    seed: int = 42
    group: str = GROUP

    def __post_init__(self):
        require_above("test_share", self.test_share)
        require_above("val_share", self.val_share)
        require_integer("seed", self.seed, minimum=0)
        if self.test_share + self.val_share >= 1:
            raise SettingsError("test_share and val_share leave nothing to train on")

    @property
    def digest(self) -> str:
        return f"md5('{self.seed}:' || {quoted(self.group)})"

    def sizes(self, groups: int) -> dict[str, int]:
        """Return the number of groups in each split, using exact arithmetic."""
        test_share = Fraction(str(self.test_share))
        val_share = Fraction(str(self.val_share))
        test_size = math.ceil(groups * test_share)
        val_size = math.ceil((groups - test_size) * val_share / (1 - test_share))
        return {
            "train": groups - test_size - val_size,
            "val": val_size,
            "test": test_size,
        }


@dataclass(frozen=True)
class SplitAssignment:
    """A SQL expression for each row's split, with group and row counts per population and split."""

    label: str
    groups: dict[tuple[str, str], int]
    rows: dict[tuple[str, str], int]

    @property
    def empty_splits(self) -> list[str]:
        return [
            f"{population} {split}"
            for (population, split), count in self.groups.items()
            if count == 0
        ]

    def require_filled(self, populations: Collection[str] = ()) -> None:
        """Raise ``DataError`` if there is no data, a requested population is missing, or any split is empty."""
        if missing := [
            population
            for population in populations
            if (population, "test") not in self.groups
        ]:
            raise DataError(f"there are no usable rows for: {', '.join(missing)}")
        if not self.groups:
            raise DataError("there are no usable rows")
        if self.empty_splits:
            raise DataError(
                f"too few players; these splits are empty: {', '.join(self.empty_splits)}"
            )

    def apply(self, labelled: DataFrame) -> DataFrame:
        return labelled.withColumn("split", expr(self.label))


class _DigestCutoff(NamedTuple):
    """The digest prefix containing a split boundary, and the rows counted so far up to that boundary."""

    prefix: str
    rows: int

    @property
    def last(self) -> str:
        return self.prefix.ljust(DIGEST_DIGITS, "f")


def exact_split(labelled: DataFrame, rule: SplitRule = SplitRule()) -> SplitAssignment:
    """Assign groups to splits in exact proportions per population, logging a warning for each empty split.

    Two cutoff digests per population define the split: the upper bounds of test and validation. They are found
    from bucket counts, and rows are labelled by comparison, avoiding a sort and a join back to the wide table.
    """
    return _place(count_groups(labelled, rule), rule)


def count_groups(labelled: DataFrame, rule: SplitRule) -> DataFrame:
    """Return the ``digest`` and ``row_count`` per population and group. Large results are staged to avoid rescans."""
    require_columns(labelled, [rule.group])
    grouped = labelled.where(f"{quoted(rule.group)} IS NOT NULL").groupBy(
        "population", quoted(rule.group)
    )
    groups = grouped.agg(*aliased_columns(row_count="count(*)")).select(
        "*", *aliased_columns(digest=rule.digest)
    )
    return groups if is_small(groups) else stage_table(groups)


def _place(groups: DataFrame, rule: SplitRule) -> SplitAssignment:
    buckets = _count_buckets(groups, BUCKET_DIGITS)
    group_counts = {}
    ranks = {}
    totals = buckets.groupby("population")[["groups", "rows"]].sum()
    for population, total in totals["groups"].items():
        sizes = rule.sizes(int(total))
        group_counts |= {(population, split): count for split, count in sizes.items()}
        ranks |= {
            (population, "test"): sizes["test"],
            (population, "val"): sizes["test"] + sizes["val"],
        }

    cutoffs = _find_cutoffs(groups, buckets, ranks)
    label_exprs = {}
    row_counts = {}
    for population, total in totals["rows"].items():
        test = cutoffs[population, "test"]
        val = cutoffs[population, "val"]
        conditions = {
            "test": f"{rule.digest} <= '{test.last}'",
            "val": f"{rule.digest} <= '{val.last}'",
        }
        label_exprs[population] = first_match(conditions, otherwise="train")
        sizes = {
            "train": int(total) - val.rows,
            "val": val.rows - test.rows,
            "test": test.rows,
        }
        row_counts |= {(population, split): count for split, count in sizes.items()}
    assignment = SplitAssignment(
        case_when("population", label_exprs, otherwise="'train'"),
        group_counts,
        row_counts,
    )
    for split in assignment.empty_splits:
        log.warning("the %s split is empty", split)
    return assignment


def _count_buckets(groups: DataFrame, prefix_length: int) -> pd.DataFrame:
    buckets = groups.groupBy(
        "population", *aliased_columns(prefix=f"left(digest, {prefix_length})")
    )
    return (
        buckets.agg(*aliased_columns(groups="count(*)", rows="sum(row_count)"))
        .toArrow()
        .sort_by("prefix")
        .to_pandas()
    )


def _find_cutoffs(
    groups: DataFrame, buckets: pd.DataFrame, ranks: dict[Boundary, int]
) -> dict[Boundary, _DigestCutoff]:
    """Find a cutoff per boundary with exactly ``ranks[boundary]`` of the population's digests at or below it.

    Buckets that straddle a boundary are recounted with a longer prefix, in one job per pass, until none remain.
    """
    cutoffs, ranks = dict.fromkeys(ranks, _DigestCutoff("", 0)), dict(ranks)
    for prefix_length in itertools.count(2 * BUCKET_DIGITS, BUCKET_DIGITS):
        for boundary, rank in list(ranks.items()):
            candidates = buckets.iloc[
                buckets["prefix"].searchsorted(cutoffs[boundary].prefix) :
            ]
            candidates = candidates[candidates["population"] == boundary[0]]
            cumulative_groups = candidates["groups"].cumsum().to_numpy()
            bucket_index = cumulative_groups.searchsorted(rank)
            prefix = candidates["prefix"].iloc[bucket_index]
            is_resolved = (
                cumulative_groups[bucket_index] == rank or len(prefix) == DIGEST_DIGITS
            )
            included_buckets = candidates.iloc[: bucket_index + is_resolved]
            cutoffs[boundary] = _DigestCutoff(
                prefix, cutoffs[boundary].rows + int(included_buckets["rows"].sum())
            )
            ranks[boundary] -= int(included_buckets["groups"].sum())
            if is_resolved:
                del ranks[boundary]
        if not ranks:
            return cutoffs
        unresolved_filter = any_of(
            f"startswith(digest, '{cutoffs[boundary].prefix}')" for boundary in ranks
        )
        buckets = _count_buckets(groups.where(unresolved_filter), prefix_length)


def with_folds(
    labelled: DataFrame, folds: int, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Add a 1-based ``fold`` column, assigning each population's groups round-robin in digest order."""
    groups = count_groups(labelled, rule).selectExpr("*", "1L AS groups")
    ranked = with_running_totals(groups, ["population"], ["digest"], "groups")
    fold_assignments = ranked.selectExpr(
        "population", quoted(rule.group), f"int(groups_before % {folds}) + 1 AS fold"
    )
    return lookup_join(labelled, fold_assignments, ["population", rule.group])


def stable_split(rule: SplitRule = SplitRule()) -> str:
    """Return a split expression with fixed digest thresholds. Shares are approximate; new data never moves a group."""
    thresholds = {"test": rule.test_share, "val": rule.test_share + rule.val_share}
    conditions = {
        split: f"{rule.digest} < '{int(threshold * 16**12):012x}'"
        for split, threshold in thresholds.items()
    }
    return first_match(conditions, otherwise="train")


def split_records(players: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Return the usable records with ``population`` and ``split`` columns."""
    usable = filter_usable_records(players)
    return exact_split(usable, rule).apply(usable)


def assign_groups(
    players: DataFrame, rule: SplitRule = SplitRule(), stable: bool = False
) -> DataFrame:
    """Return the split and usable row count for each population and group."""
    groups = count_groups(filter_usable_records(players), rule)
    split_expr = stable_split(rule) if stable else _place(groups, rule).label
    return groups.selectExpr(
        "population", quoted(rule.group), f"{split_expr} AS split", "row_count"
    )


def split_statistics(players: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Summarise raw rows by population and outcome (split or drop reason), including outcomes with no rows."""
    drop_reason = first_match(
        {
            "missing_target": TARGET_MISSING,
            "rejected": f"{TRAINING_REJECT_REASON} IS NOT NULL",
        }
    )
    outcome = f"coalesce({drop_reason}, {exact_split(filter_usable_records(players), rule).label})"
    stats = struct_of(
        row_count="count(*)",
        players=f"count(DISTINCT {quoted(rule.group)})",
        mean=f"avg({nan_to_null(TARGET)})",
    )
    outcomes = (
        with_population(players)
        .groupBy("population", *aliased_columns(outcome=outcome))
        .agg(*aliased_columns(figures=stats))
    )
    populations = outcomes.groupBy("population").agg(
        *aliased_columns(
            found="map_from_entries(collect_list(struct(outcome, figures)))",
            total="sum(figures.row_count)",
        )
    )
    return populations.selectExpr(
        "*", f"explode({literal(OUTCOMES)}) AS outcome"
    ).select(
        "population",
        "outcome",
        *aliased_columns(
            row_count="coalesce(found[outcome].row_count, 0)",
            players="coalesce(found[outcome].players, 0)",
            row_share="coalesce(found[outcome].row_count, 0) / total",
            target_mean="found[outcome].mean",
        ),
    )


def edition_split(labelled: DataFrame) -> str:
    """Return a split expression using each population's latest edition for test and the previous one for validation."""
    editions = labelled.select("population", "game_version").distinct()
    latest_editions = top_k(
        editions, ["population"], [desc("game_version")], limit=2, rank="age"
    )
    held_out: dict[str, dict[int, str]] = {}
    for row in latest_editions.collect():
        held_out.setdefault(row.population, {})[row.game_version] = (
            "'test'" if row.age == 1 else "'val'"
        )
    label_exprs = {
        population: case_when("game_version", splits, "'train'")
        for population, splits in held_out.items()
    }
    return case_when("population", label_exprs, otherwise="'train'")


def audit_leakage(players: DataFrame, rule: SplitRule = SplitRule()) -> DataFrame:
    """Count shared players and leaked rows for each pair of splits, under grouped and by-edition splitting."""
    usable = filter_usable_records(players)
    grouped_expr, edition_expr = run_concurrently(
        players.sparkSession,
        lambda: exact_split(usable, rule).label,
        lambda: edition_split(usable),
    )
    schemes = f"explode(map('grouped', {grouped_expr}, 'by_edition', {edition_expr})) AS (scheme, split)"
    per_player = (
        usable.selectExpr("population", quoted(rule.group), schemes)
        .groupBy("scheme", "population", quoted(rule.group))
        .agg(
            *aliased_columns(
                **{split: f"count_if(split = '{split}')" for split in SPLITS}
            )
        )
    )
    pairs = array_of(
        struct_of(
            split_pair=f"'{first}_{second}'",
            first_players=f"count_if({first} > 0)",
            second_players=f"count_if({second} > 0)",
            shared_players=f"count_if({first} > 0 AND {second} > 0)",
            leaked_rows=f"sum(if({first} > 0, {second}, 0))",
        )
        for first, second in itertools.combinations(SPLITS, 2)
    )
    leakage_stats = per_player.groupBy("scheme", "population").agg(
        *aliased_columns(pairs=pairs)
    )
    return leakage_stats.selectExpr("scheme", "population", "inline(pairs)")
