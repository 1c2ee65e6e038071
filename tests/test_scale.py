"""Check query plans for skew, excess shuffles and wide scans, which results on small tables would not reveal."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from pitchwork.errors import DataError
from pitchwork.operators import associations, charts, filters, skew
from pitchwork.operators.ranking import with_running_totals
from pitchwork.operators.skew import (
    SALT_COLUMN,
    compute_key_sizes,
    lookup_join,
    salt_hot_keys,
)
from pitchwork.plans import errors, evaluation, explorer, inputs, profiling
from pitchwork.session import (
    checkpointed,
    run_concurrently,
    get_shared_folder,
    new_work_folder,
)
from pitchwork.sources import files
from pitchwork.sources.files import VersionedFolder, exists, write_document
from pitchwork.sources.snapshots import SnapshotTable
from pitchwork.sources.tables import stage_table, staging, write_table
from tests.made_up import make_player, make_prediction
from tests.support import assert_same_rows, with_row_counter, session_settings


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return 900 rows, of which 600 have key 0 and 10 have a null key."""
    return spark.range(900, numPartitions=4).selectExpr(
        "if(id % 3 > 0, 0, nullif(id % 99 + 1, 4)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, large_plans, capsys, how):
    lookup_df = spark.range(60).selectExpr("id div 2 AS key", "id AS detail")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert SALT_COLUMN in get_query_plan(joined_df, capsys)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_broadcast_decision_uses_uncompressed_lookup_size(
    spark, skewed, tmp_path, capsys
):
    source_df = write_table(spark.range(50_000).toDF("key"), f"{tmp_path}/source")
    small_df = source_df.filter("key < 9")
    wide_df = source_df.filter("key < 2000").selectExpr(
        "key", "array_repeat(0D, 40) AS zeros"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert SALT_COLUMN not in get_query_plan(
            lookup_join(skewed, small_df, ["key"]), capsys
        )
        assert SALT_COLUMN in get_query_plan(
            lookup_join(skewed, wide_df, ["key"]), capsys
        )


def test_only_hot_key_is_salted(spark, skewed, large_plans):
    facts_df, lookup_df = salt_hot_keys(skewed, spark.range(99).toDF("key"), ["key"])
    assert (
        max(Counter((row.key, row[SALT_COLUMN]) for row in facts_df.collect()).values())
        < 40
    )
    assert lookup_df.count() == 98 + 600 // 20


def test_salting_with_precomputed_key_sizes_skips_fact_scan(spark, skewed, large_plans):
    facts_df, rows_read = with_row_counter(skewed)
    key_sizes_df = skewed.groupBy("key").count().toDF("key", "total_rows")
    facts_df, _ = salt_hot_keys(
        facts_df, spark.range(99).toDF("key"), ["key"], key_sizes_df
    )
    assert rows_read.value == 0
    assert (
        max(Counter((row.key, row[SALT_COLUMN]) for row in facts_df.collect()).values())
        < 40
    )


def test_compute_key_sizes_counts_groups_and_detects_hot_key_in_one_pass(spark):
    df = spark.range(300_000).selectExpr(
        "nullif(id % 3, 0) AS run_id", "if(id % 5 = 0, -1, id) AS key"
    )
    facts_df, rows_read = with_row_counter(df)
    run_sizes_df, key_sizes_df = compute_key_sizes(
        facts_df, counted=["run_id"], estimated=["key"]
    )
    assert_same_rows(run_sizes_df, [(None, 100_000), (1, 100_000), (2, 100_000)])
    estimates = {row.key: float(row.total_rows) for row in key_sizes_df.collect()}
    assert estimates.pop(-1) == pytest.approx(60_000, rel=0.6)
    assert len(estimates) < 1000 and max(estimates.values()) <= 1000
    assert rows_read.value == 300_000


@pytest.mark.parametrize(("run_size", "passes"), [(10, 2), (40, 3)])
def test_spearman_computes_run_and_record_key_sizes_in_one_pass(
    spark, table, large_plans, monkeypatch, run_size, passes
):
    increasing_error_rows = [
        make_prediction(1, player_id, 70, 71 + player_id)
        for player_id in range(run_size)
    ]
    null_run_rows = [
        make_prediction(None, player_id, 70, 69 - player_id) for player_id in (0, 1, 1)
    ]
    unmatched_rows = [
        make_prediction(1, 99, 70, 0),
        make_prediction(1, 0, 70, 0, game_version=None),
    ]
    rows = increasing_error_rows + null_run_rows + unmatched_rows
    predictions_df, rows_read = with_row_counter(table("predictions", rows))
    players_df = table(
        "players",
        [make_player(player_id, age=player_id) for player_id in range(run_size)] * 2,
    )
    monkeypatch.setattr(inputs, "tables", lambda *_: [predictions_df, players_df])
    result_df = (
        errors.feature_error_spearman(spark, "unused")
        .filter("feature = 'age'")
        .drop("population", "feature")
    )
    assert_same_rows(result_df, [(1, run_size, 1.0, 1.0), (None, 3, -1.0, 1.0)])
    assert rows_read.value <= passes * len(rows)


def test_running_totals_match_window_and_split_large_group_across_partitions(
    skewed, large_plans
):
    df = skewed.selectExpr("nullif(key, 0) AS key", "id", "id % 5 AS weight")
    totals_df = with_running_totals(df, ["key"], [desc("id")], "weight")
    key_window = Window.partitionBy("key")
    preceding_sum = F.sum("weight").over(key_window.orderBy(desc("id"))) - df.weight
    expected_df = df.select("*", preceding_sum, F.sum("weight").over(key_window))
    assert_same_rows(totals_df, expected_df)
    assert (
        max(
            row["count"]
            for row in totals_df.groupBy(spark_partition_id()).count().collect()
        )
        < 400
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiling.records_per_player, 2),
        (profiling.duplicate_records, 5),
        (evaluation.score_players, 45),
        (explorer.training_curves, 2),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, capsys, query, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(query(spark, sample_dir), capsys)
    )
    assert [schema.count(":") for schema in schemas] == [columns]


def test_scoring_does_not_shuffle(spark, sample_dir, capsys):
    assert "Exchange" not in get_query_plan(
        evaluation.score_players(spark, sample_dir), capsys
    )


def test_largest_errors_applies_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(errors.largest_errors(spark, sample_dir), capsys)
    assert (
        "row_number(), 10, Partial" in plan
        and "In(population, [goalkeeper,outfield])" in plan
    )


def test_json_document_is_parsed_once(spark, sample_dir, capsys):
    assert (
        get_query_plan(explorer.explorer_overview(spark, sample_dir), capsys).count(
            "parseJson"
        )
        == 1
    )


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert new_work_folder(spark, "x").startswith(get_shared_folder(spark))
    assert (
        "ReliableCheckpointRDD"
        in checkpointed(spark.range(3)).rdd.toDebugString().decode()
    )


def test_write_table_does_not_overwrite_input_or_unrelated_files(spark, tmp_path):
    stored_df = write_table(spark.range(3), f"{tmp_path}/a b")
    with pytest.raises(DataError, match="an input of this job"):
        write_table(stored_df, f"{tmp_path}/a b")
    (tmp_path / "a b" / "notes.txt").touch()
    with pytest.raises(DataError, match="notes.txt"):
        write_table(spark.range(1), f"{tmp_path}/a b")
    assert stored_df.count() == 3


def test_prune_retains_versions_from_other_runs(spark, tmp_path):
    VersionedFolder(spark, tmp_path).add_text("from an earlier run")
    versions = VersionedFolder(spark, tmp_path)
    for text in ("a", "b", "c"):
        versions.add_text(text)
        versions.prune(keep=1)
    assert [file.read_text() for file in sorted(tmp_path.glob("v*"))] == [
        "from an earlier run",
        "c",
    ]


def test_interrupted_write_leaves_previous_document_intact(
    spark, tmp_path, monkeypatch
):
    for version in (1, 2):
        write_document(spark, f"{tmp_path}/report.json", {"version": version})
    assert [file.name for file in tmp_path.glob("report*")] == ["report.json"]

    def fail_after_partial_write(spark, path, text):
        (tmp_path / path).write_text(text[:3])
        raise OSError("stopped")

    monkeypatch.setattr(files, "write_text", fail_after_partial_write)
    with pytest.raises(OSError, match="stopped"):
        write_document(spark, f"{tmp_path}/report.json", {"version": 3})
    assert '"version": 2' in files.read_text(spark, f"{tmp_path}/report.json")


def test_staged_tables_are_removed_when_their_job_ends(spark):
    def write_staged_file() -> str:
        return stage_table(spark.range(3)).inputFiles()[0]

    with staging(spark):
        scoped_files = [
            write_staged_file(),
            *run_concurrently(spark, write_staged_file),
        ]
    assert [exists(spark, file) for file in (*scoped_files, write_staged_file())] == [
        False,
        False,
        True,
    ]


def test_single_key_upsert_does_not_shuffle_existing_rows(
    spark, tmp_path, monkeypatch, capsys
):
    table = SnapshotTable(spark, tmp_path)
    original_replace = SnapshotTable.replace
    table.upsert(
        spark.range(4).selectExpr("nullif(id, 0) AS key", "'old' AS value"), ["key"]
    )
    monkeypatch.setattr(
        SnapshotTable,
        "replace",
        lambda self, df: df.explain() or original_replace(self, df),
    )
    table.upsert(spark.sql("SELECT bigint(NULL) AS key, 'new' AS value"), ["key"])
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(table.read(), [(None, "new"), (1, "old"), (2, "old"), (3, "old")])


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the total shuffle records written by its Exchange nodes."""
    df.collect()
    records_written = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return records_written


@pytest.fixture
def many_predictions(spark):
    value_exprs = [
        f"double(id % 50) AS {name}"
        for name in ("actual_overall", "predicted_overall", "error")
    ]
    key_exprs = "id div 100000 AS run_id", "'outfield' AS population", "id AS player_id"
    return spark.range(200_100).selectExpr(
        *key_exprs, *value_exprs, "1D AS absolute_error"
    )


def test_scatter_sample_limits_rows_before_shuffle(many_predictions):
    assert (
        30
        <= count_shuffled_rows(charts.scatter_sample(many_predictions, size=10))
        < 10_000
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_population_charts_reuse_row_counts(spark, many_predictions, broadcast_limit):
    valid_df, rows_read = with_row_counter(many_predictions)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        chart_rows = charts.population_charts(valid_df, size=200).collect()
    assert sorted((row.total_rows, row.shown_rows) for row in chart_rows) == [
        (100, 100),
        (100_000, 200),
        (100_000, 200),
    ]
    assert rows_read.value <= 6 * many_predictions.count()


def test_predictions_are_prefiltered_before_matching_requests(
    table, many_predictions, monkeypatch
):
    requests = [
        {"request_id": 1, "run_id": 2},
        {"request_id": 2, "run_id": 0, "player_id_text": "7"},
    ]
    candidate_counts = []
    original_answer = filters._answer
    monkeypatch.setattr(
        filters,
        "_answer",
        lambda *args: candidate_counts.append(args[1].count())
        or original_answer(*args),
    )
    counts_df = filters.match_counts(
        table("filter_requests", requests), many_predictions
    )
    assert_same_rows(counts_df, [(1, True, 100, 100), (2, True, 100_000, 1)])
    assert candidate_counts == [101]


def test_requests_per_task_are_bounded_for_skewed_run(
    table, many_predictions, monkeypatch
):
    original_count_in_boxes = filters._count_in_boxes

    def count_with_size_limit(points, boxes):
        if max(len(points), len(boxes)) > 80:
            raise MemoryError(
                f"one task got {len(points)} predictions and {len(boxes)} requests"
            )
        return original_count_in_boxes(points, boxes)

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(filters, "_count_in_boxes", count_with_size_limit)
    requests = [{"request_id": request_id, "run_id": 2} for request_id in range(400)]
    counts_df = filters.match_counts(
        table("filter_requests", requests), many_predictions
    )
    assert_same_rows(
        counts_df, [(request_id, True, 100, 100) for request_id in range(400)]
    )
