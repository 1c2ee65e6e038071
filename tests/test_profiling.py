import json
import math

import numpy as np
import pytest

from pitchwork.domain import NUMERIC_FEATURES
from pitchwork.errors import DataError
from pitchwork.operators import profiling
from pitchwork.operators.populations import with_population
from pitchwork.operators.redundancy import compute_redundancy_r2
from pitchwork.operators.statistics import summarise_values
from pitchwork.operators.validation import find_unknown_foot_values, validation_report
from pitchwork.plans import profiling as queries
from tests.made_up import INF, NAN, make_edge_case_players, make_player
from tests.support import assert_same_rows, index_by_key


@pytest.mark.parametrize(
    ("rows", "schema", "issues", "passes"),
    [
        ([(0,), (100,)], "overall int", [], True),
        ([(80.0,), (NAN,)], "overall double", ["missing_values"], True),
        ([(None,), (101,)], "overall int", ["missing_values", "out_of_range"], False),
        ([("high",)], "overall string", ["not_numeric"], False),
        ([(80,)], "pace int", [], False),
    ],
)
def test_target_validation(spark, rows, schema, issues, passes):
    df = spark.createDataFrame(rows, schema)
    report = validation_report(df)
    assert (report["target_issues"], report["passes_gate"]) == (issues, passes)
    if not passes:
        with pytest.raises(DataError, match=issues[-1] if issues else "absent"):
            validation_report(df, strict=True)


def test_report_counts_full_row_duplicates_and_classifies_columns(spark):
    rows = [(80, NAN, None), (80, NAN, None), (80, NAN, ""), (80, INF, "NA")]
    report = validation_report(
        spark.createDataFrame(rows, "overall int, `top.speed` double, `it's` string")
    )
    assert report["duplicate_rows"] == 1
    assert report["missing_values"] == {"it's": 2, "top.speed": 3}
    assert (report["numerical_columns"], report["categorical_columns"]) == (
        ["overall", "top.speed"],
        ["it's"],
    )


def test_missingness_tier_boundaries(spark):
    df = spark.range(20).selectExpr(
        *(
            f"if(id < {null_count}, NULL, id) AS c{null_count}"
            for null_count in (0, 1, 2, 10, 11)
        )
    )
    tiers = [row.tier for row in profiling.column_missingness(df).collect()]
    assert tiers == ["none", "under_10", "10_to_50", "10_to_50", "over_50"]


@pytest.mark.parametrize("kind", ["int", "double"])
def test_bins_are_upper_inclusive(spark, kind):
    bins = sorted(
        profiling.target_distribution(
            spark.range(31).selectExpr(f"{kind}(id) AS overall")
        ).collect()
    )
    assert [row.row_count for row in bins] == [4] + [3] * 9
    assert (bins[0].lower_edge, bins[-1].upper_edge) == pytest.approx((-0.03, 30))


@pytest.mark.parametrize(("value", "margin"), [(0, 0.001), (-50, 0.05)])
def test_constant_target_falls_in_middle_bin(spark, value, margin):
    bins = sorted(
        profiling.target_distribution(
            spark.range(3).selectExpr(f"{value} AS overall")
        ).collect()
    )
    assert [row.row_count for row in bins] == [0, 0, 0, 0, 3, 0, 0, 0, 0, 0]
    assert (bins[0].lower_edge, bins[-1].upper_edge) == pytest.approx(
        (value - margin, value + margin)
    )


def test_statistics_are_exact_across_partitions_with_large_offset(spark, large_plans):
    values_df = spark.range(1001).selectExpr("id = 0 AS alone", "1e9 + id / 8 AS value")
    summary = index_by_key(summarise_values(values_df, ["alone"]), "alone")
    assert summary[False].median_value == 1e9 + 500.5 / 8
    assert summary[False].squared_deviations == pytest.approx(
        (1000**3 - 1000) / 12 / 64, rel=1e-9
    )
    assert (summary[True].median_value, summary[True].squared_deviations) == (1e9, 0)


def test_strict_category_check_reports_unknown_values(table):
    assert find_unknown_foot_values(
        table("players", [make_player(1), make_player(2, preferred_foot=None)]),
        strict=True,
    ).isEmpty()
    with pytest.raises(DataError, match="'', 'Both'"):
        find_unknown_foot_values(
            table(
                "players",
                [
                    make_player(1, preferred_foot="Both"),
                    make_player(2, preferred_foot=""),
                ],
            ),
            strict=True,
        )


def test_redundancy_r2_matches_numpy_least_squares(table):
    overrides = [
        {"pace": float(row["height_cm"] + 2 * row["weak_foot"]), "wage_eur": 0.1}
        for row in make_edge_case_players()
    ]
    players_df = table(
        "players",
        [row | override for row, override in zip(make_edge_case_players(), overrides)],
    ).repartition(3)
    players_pdf = with_population(players_df).toPandas().replace([INF, -INF], NAN)
    expected = []
    for population, features in NUMERIC_FEATURES.items():
        for column_name in set(profiling.candidate_columns(players_df)) - set(features):
            rows = (
                players_pdf.loc[
                    players_pdf.population == population, [*features, column_name]
                ]
                .dropna()
                .to_numpy(float)
            )
            if len(rows):
                design_matrix = np.column_stack([np.ones(len(rows)), rows[:, :-1]])
                target = rows[:, -1]
                residuals = (
                    target - design_matrix @ np.linalg.lstsq(design_matrix, target)[0]
                )
                r2 = 1 - residuals.var() / target.var() if np.ptp(target) else None
                expected.append((population, column_name, len(rows), r2))
    actual = index_by_key(
        compute_redundancy_r2(players_df), "population", "column_name"
    )
    assert_same_rows(actual.values(), expected, tolerance=1e-7)
    assert (actual["outfield", "pace"].r2, actual["outfield", "wage_eur"].r2) == (
        pytest.approx(1),
        None,
    )


def test_profile_document(spark, odd_dir, tmp_path):
    summary = queries.profile_dataset(spark, odd_dir, tmp_path).first()
    document = json.loads((tmp_path / "profile.json").read_text())
    bins = document["target_analysis"]["distribution"]
    assert (
        len(bins) == 10
        and sum(entry["row_count"] for entry in bins)
        == summary.total_rows - summary.target_missing
    )
    assert [entry["column_name"] for entry in document["missing_analysis"]] == document[
        "columns"
    ]
    assert {"dtype", "missing_count", "missing_pct"} <= set(
        document["missing_analysis"][0]
    )
    assert document["integrity"]["duplicate_rows"] == summary.duplicate_rows > 0


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_approx_profile_is_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = spark.read.parquet(f"{data_dir}/players.parquet").toArrow().to_pydict()
    profile = index_by_key(
        queries.approx_dataset_profile(spark, data_dir), "column_name"
    )
    assert set(profile) == set(columns)
    for column_name, values in columns.items():
        non_missing_values, row = [
            value for value in values if value is not None and value == value
        ], profile[column_name]
        finite_values = [
            value
            for value in non_missing_values
            if not isinstance(value, str) and math.isfinite(value)
        ]
        assert row.present_count == len(non_missing_values)
        assert abs(row.approx_distinct - len(set(non_missing_values))) <= max(
            2, 0.05 * len(set(non_missing_values))
        )
        assert (row.approx_median is None) == (not finite_values)
        assert (
            sum(value < row.approx_median for value in finite_values)
            <= 0.51 * len(finite_values) + 1
        )
        assert (
            sum(value > row.approx_median for value in finite_values)
            <= 0.51 * len(finite_values) + 1
        )


def test_approx_profile_handles_high_cardinality(spark):
    row = profiling.approximate_profile(spark.range(1_000_000)).first()
    assert row.approx_distinct == pytest.approx(1_000_000, rel=0.05)
    assert row.approx_median == pytest.approx(500_000, abs=10_000)
