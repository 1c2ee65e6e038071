import hashlib
import json
import math
from collections import Counter
from dataclasses import asdict

import pytest

from pitchwork.domain import FEATURES
from pitchwork.errors import DataError, ModelError, SettingsError
from pitchwork.jobs.preparation import fit_state, prepare, preprocess
from pitchwork.operators.populations import select_features
from pitchwork.operators.preprocessing import (
    FeatureState,
    fit_state_table,
    states_from_table,
)
from pitchwork.operators.splitting import SplitRule, assign_groups, split_records
from pitchwork.plans import preparation as queries
from pitchwork.sources.models import load_states
from tests.made_up import NAN, make_clean_players, make_player
from tests.support import index_by_key


def test_population_falls_back_to_club_position(table):
    players_df = table(
        "players", [make_player(1, player_positions="CB, GK", club_position="GK")]
    )
    assert select_features(players_df).first().population == "outfield"
    assert (
        select_features(players_df.drop("player_positions")).first().population
        == "goalkeeper"
    )
    with pytest.raises(DataError, match="player_positions or club_position"):
        select_features(players_df.drop("player_positions", "club_position"))
    with pytest.raises(DataError, match="overall, age, weak_foot"):
        select_features(players_df.drop("age", "weak_foot", "overall"))


@pytest.mark.parametrize(
    ("count", "rule", "test", "val"),
    [
        (1, SplitRule(), 1, 0),
        (2, SplitRule(), 1, 1),
        (20, SplitRule(), 3, 3),
        (101, SplitRule(), 16, 15),
        (50, SplitRule(test_share=0.1, val_share=0.3, seed=7), 5, 15),
    ],
)
def test_players_are_assigned_to_splits_in_hash_order(table, count, rule, test, val):
    assignments = index_by_key(
        assign_groups(
            table("players", [make_player(player_id) for player_id in range(count)]),
            rule,
        ),
        "player_id",
    )
    ordered_ids = sorted(
        range(count),
        key=lambda player_id: hashlib.md5(
            f"{rule.seed}:{player_id}".encode()
        ).hexdigest(),
    )
    assert [assignments[player_id].split for player_id in ordered_ids] == [
        "test"
    ] * test + ["val"] * val + ["train"] * (count - test - val)


def test_split_supports_custom_group_column(table):
    players_df = table(
        "players",
        [
            make_player(player_id, club_name=f"club {player_id % 20}")
            for player_id in range(60)
        ],
    )
    assignments = assign_groups(players_df, SplitRule(group="club_name")).collect()
    assert Counter(row.split for row in assignments) == {
        "train": 14,
        "val": 3,
        "test": 3,
    }


@pytest.mark.parametrize(
    "changes",
    [{"test_share": 0}, {"val_share": NAN}, {"val_share": 0.85}, {"seed": "1'"}],
)
def test_rejects_invalid_split_rules(changes):
    with pytest.raises(SettingsError):
        SplitRule(**changes)


def test_empty_split_is_logged_or_rejected(table, tmp_path, caplog):
    players_df = table("players", [make_player(1), make_player(2)])
    assert assign_groups(players_df).count() == 2
    assert "outfield train split is empty" in caplog.text
    with pytest.raises(DataError, match="empty: outfield train"):
        preprocess(players_df, tmp_path)
    with pytest.raises(DataError, match="without any train value"):
        fit_state(players_df, tmp_path)
    with pytest.raises(DataError, match="no usable rows"):
        preprocess(players_df.limit(0), tmp_path)


def test_stable_split_matches_ratios_and_keeps_assignments_when_players_are_added(
    spark,
):
    def get_split_assignments(player_count):
        players_df = spark.range(player_count).selectExpr(
            "id AS player_id",
            "explode(array('GK', 'ST')) AS player_positions",
            "70 AS overall",
            "'Left' AS preferred_foot",
            "50D AS mentality_composure",
        )
        return {
            key: row.split
            for key, row in index_by_key(
                assign_groups(players_df, stable=True), 0, 1
            ).items()
        }

    subset_assignments = get_split_assignments(500)
    all_assignments = get_split_assignments(20_000)
    assert subset_assignments.items() <= all_assignments.items()
    assert all(
        all_assignments["goalkeeper", player_id]
        == all_assignments["outfield", player_id]
        for player_id in range(20_000)
    )
    for split, ratio in {"train": 0.7, "val": 0.15, "test": 0.15}.items():
        assert abs(
            Counter(all_assignments.values())[split] / 2 - 20_000 * ratio
        ) <= 5 * math.sqrt(20_000 * ratio * (1 - ratio))


def test_fitted_state_matches_hand_computed_values(table):
    ages = [20, 21, 24, 35, None]
    preferred_feet = ["Right", "Left", "Left", "Right", None]
    rows = [
        make_player(player_id, age=age, preferred_foot=foot)
        for player_id, (age, foot) in enumerate(zip(ages, preferred_feet))
    ]
    train_df = table("players", rows).selectExpr(
        "*", "'outfield' AS population", "'train' AS split"
    )
    state = {
        name: (row.fill, row.mean, row.scale)
        for name, row in index_by_key(fit_state_table(train_df), "feature").items()
    }
    assert state["age"] == pytest.approx((22.5, 24.5, math.sqrt(29.4)))
    assert state["preferred_foot"] == pytest.approx((0, 0.4, math.sqrt(0.24)))
    assert state["skill_moves"] == (2, 2, 1)


def test_held_out_rows_do_not_leak_into_fitted_state(table):
    prepared = prepare(table("players", make_clean_players()))
    held_out_ids = {
        row.player_id for row in prepared.records.where("split != 'train'").collect()
    }
    modified_rows = [
        (
            row | {"age": 99, "height_cm": None}
            if row["player_id"] in held_out_ids
            else row
        )
        for row in make_clean_players()
    ]
    assert prepare(table("players", modified_rows)).states == prepared.states


def test_fit_state_error_names_feature_without_train_values(table, tmp_path):
    with pytest.raises(DataError, match="outfield.power_stamina"):
        fit_state(
            table(
                "players",
                [make_player(player_id, power_stamina=None) for player_id in range(9)],
            ),
            tmp_path,
        )


def test_preprocessing_row_counts_reconcile(spark, odd_dir, tmp_path):
    players_df = spark.read.parquet(f"{odd_dir}/players.parquet")
    valid_count = preprocess(players_df, tmp_path).count()
    report = json.loads((tmp_path / "report.json").read_text())
    quarantine_counts = Counter(
        row.reason for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    )
    assert set(quarantine_counts) == {
        "target_out_of_range",
        "unexpected_foot",
        "infinite_feature",
    }
    assert (
        valid_count
        + sum(quarantine_counts.values())
        + report["dropped_rows"]["missing_target"]
        == players_df.count()
    )
    assert sum(split["rows"] for split in report["splits"]) == valid_count
    split_counts = Counter(
        (row.population, row.split) for row in assign_groups(players_df).collect()
    )
    assert {
        (split["population"], split["split"]): split["players"]
        for split in report["splits"]
    } == split_counts

    state_df = spark.read.parquet(f"{tmp_path}/state")
    assert load_states(spark, f"{tmp_path}/state") == prepare(players_df).states
    with pytest.raises(ModelError, match="schema version 2"):
        states_from_table(state_df.replace(1, 2, "schema_version"))
    with pytest.raises(DataError, match="unexpected_foot"):
        preprocess(players_df, tmp_path, strict=True)


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"schema_version": 2}, "schema version 2"),
        (
            {"feature_names": ["pace", *FEATURES["goalkeeper"][1:]]},
            r"missing \['age'\], extra \['pace'\]",
        ),
        ({"means": [0.0] * 11}, "per feature"),
        ({"fills": [NAN] * 12}, "finite"),
        ({"scales": [0.0] * 12}, "not positive"),
    ],
)
def test_rejects_invalid_feature_states(changes, message):
    state = FeatureState(
        "goalkeeper", list(FEATURES["goalkeeper"]), [0.0] * 12, [0.0] * 12, [1.0] * 12
    )
    with pytest.raises(ModelError, match=message):
        FeatureState(**asdict(state) | changes)


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_approx_medians_are_train_values_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_pdf = (
        split_records(spark.read.parquet(f"{data_dir}/players.parquet"))
        .where("split = 'train'")
        .toPandas()
    )
    rows = queries.approx_feature_medians(spark, data_dir).collect()
    assert len(rows) == 11 + 34
    for row in rows:
        values = train_pdf.loc[train_pdf.population == row.population, row.feature]
        assert (row.present_count, row.missing_count) == (
            values.count(),
            values.isna().sum(),
        )
        assert (values == row.approx_fill).any()
        assert (
            max((values < row.approx_fill).sum(), (values > row.approx_fill).sum())
            <= 0.501 * values.count() + 1
        )
