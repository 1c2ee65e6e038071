"""Tests for CSV ingestion. All file contents are synthetic, and malformed files are intentional."""

import csv
import gzip
import random

import pytest

from pitchwork.errors import DataError
from pitchwork.functions.csv_fields import (
    field_count,
    split_fields,
    has_unclosed_quote,
    mask_quoted_fields,
)
from pitchwork.jobs.ingestion import ingest_files, load_dataset, merge_files
from pitchwork.operators.deliveries import validate_files, upsert_records
from pitchwork.plans import deliveries
from pitchwork.session import checkpointed
from pitchwork.sources import csv_tables, text_files
from pitchwork.sources.schemas import PLAYERS
from pitchwork.sources.snapshots import SnapshotTable
from pitchwork.sources.text_files import read_csv_lines
from tests.made_up import make_file_lines, make_player
from tests.support import (
    assert_same_rows,
    index_by_key,
    with_row_counter,
    session_settings,
)

HEADER = "player_id,game_version,game_update,overall"


def test_split_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(0)
    lines = {
        "".join(rng.choices('"",,aé𝔸 ', k=rng.randint(1, 10))) for _ in range(4000)
    }
    masked_line = mask_quoted_fields("line")
    df = spark.createDataFrame([(line,) for line in lines], "line string").selectExpr(
        "line",
        has_unclosed_quote(masked_line),
        field_count(masked_line),
        split_fields("line"),
    )
    for line, is_unclosed, count, fields in df.collect():
        records = list(csv.reader([line, "next line"]))
        assert is_unclosed == (len(records) == 1), line
        assert is_unclosed or (fields, count) == (records[0], len(records[0])), line


def test_file_validation_reports_first_failure_reason(spark, odd_dir):
    results = index_by_key(deliveries.gate_player_files(spark, odd_dir), "file_name")
    expected = {
        "ok": "ok",
        "long line": "unreadable",
        "cut off": "unreadable",
        "blank header": "unreadable",
        "headless": "unreadable",
        "header only": "no_rows",
        "miscased": "no_target",
        "text": "target_not_numeric",
        "range": "target_out_of_range",
        "é later": "no_position_column",
        "club only": "missing_columns",
        "no values": "no_target_values",
        "foot": "unexpected_foot",
    }
    assert {name: results[name].verdict for name in expected} == expected
    assert tuple(results["cut off"])[2:] == (None, None, None, None)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "in+1 é").mkdir()
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 601)]
    (tmp_path / "in+1 é" / "long.csv").write_text("\r\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\n1\n"))
    (tmp_path / "empty.csv").touch()
    (tmp_path / "notes.txt").write_text("not a delivery")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = read_csv_lines(spark, tmp_path).collect()
    expected = [
        ("in+1 é/long.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        actual,
        expected
        + [("packed.csv.gz", 1, "a"), ("packed.csv.gz", 2, "1"), ("empty.csv", 1, "")],
    )


def test_missing_input_raises_data_error(spark, tmp_path):
    with pytest.raises(DataError, match="does not exist"):
        read_csv_lines(spark, tmp_path / "absent")
    with pytest.raises(DataError, match="no CSV files"):
        read_csv_lines(spark, tmp_path)
    with pytest.raises(DataError, match="does not exist"):
        load_dataset(spark, tmp_path / "absent.parquet")


def test_ingest_writes_all_columns_and_is_idempotent(spark, table, tmp_path):
    lines_df = table(
        "player_lines",
        make_file_lines("a", HEADER, "1,1,1, 70.5")
        + make_file_lines("b", HEADER, '2,1,1,"7'),
    )
    ingest_files(lines_df, tmp_path)
    records_df = ingest_files(lines_df, tmp_path)
    assert records_df.columns == ["file_name", "line_no", *PLAYERS.names, "population"]
    assert_same_rows(
        records_df.select("player_id", "overall", "age", "population"),
        [(1, 70.5, None, None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/files"), [("b", "unclosed_quote", 1)]
    )


def test_merge_is_idempotent_and_failed_write_leaves_table_readable(
    spark, table, tmp_path
):
    existing_df = table(
        "players", [make_player(1), make_player(1), make_player(2, overall=61)]
    )
    lines_df = table(
        "player_lines",
        make_file_lines("a", HEADER, "1,1,1,70", "1,1,1,71", "3,1,1,NA", ",1,1,50"),
    )
    merged_df = merge_files(existing_df, lines_df, tmp_path).select(
        "player_id", "overall", "action", "source_file"
    )
    assert_same_rows(
        merged_df,
        [
            (1, 71.0, "updated", "a"),
            (2, 61.0, "kept", None),
            (3, None, "inserted", "a"),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine/lines_without_key").count() == 1

    players = SnapshotTable(spark, f"{tmp_path}/players")
    rows_before = players.read().collect()
    assert players.read().columns == PLAYERS.names
    with pytest.raises(Exception, match="stopped"):
        players.replace(
            players.read().filter("player_id < 3 OR raise_error('stopped') IS NULL")
        )
    assert_same_rows(players.read(), rows_before)
    merge_files(existing_df, lines_df, tmp_path)
    assert_same_rows(load_dataset(spark, f"{tmp_path}/players").rows, rows_before)


def test_csv_schema_is_inferred_from_all_rows(spark, tmp_path):
    path = tmp_path / "raw (old).csv"
    path.write_text("overall,pace,short.name\n" + "80,85,1\n" * 50 + '70,NA,"Doe, J"\n')
    df = load_dataset(spark, path).rows
    assert df.dtypes == [
        ("overall", "bigint"),
        ("pace", "double"),
        ("short.name", "string"),
    ]
    assert_same_rows(df, [(80, 85.0, "1")] * 50 + [(70, None, "Doe, J")])
    path.write_text('overall\n"80\n')
    with pytest.raises(DataError, match="unclosed_quote"):
        load_dataset(spark, path)


@pytest.mark.parametrize("output", ["lake", "elsewhere"])
def test_merge_updates_ingested_record_without_modifying_input(
    spark, table, tmp_path, output
):
    initial_lines = make_file_lines("y.csv", HEADER, "2,1,1,59") + make_file_lines(
        "z.csv", HEADER, "1,1,1,50", "2,1,1,60", ",1,1,7"
    )
    existing_df = ingest_files(table("player_lines", initial_lines), tmp_path / "lake")
    merged_df = merge_files(
        existing_df,
        table("player_lines", make_file_lines("a.csv", HEADER, "1,1,1,99")),
        tmp_path / output,
    )
    expected = [
        (1, 99.0, "updated", "a.csv"),
        (2, 60.0, "kept", None),
        (None, 7.0, "kept", None),
    ]
    assert_same_rows(
        merged_df.select("player_id", "overall", "action", "source_file"), expected
    )
    assert spark.read.parquet(f"{tmp_path}/lake/records").count() == 4


def test_merge_fails_before_writing_if_output_would_overwrite_input(table, tmp_path):
    lines_df = table("player_lines", make_file_lines("a", HEADER, "1,1,1,70"))
    table("players", [make_player(1)]).write.parquet(f"{tmp_path}/changes")
    with pytest.raises(DataError, match="an input of this job"):
        merge_files(
            lines_df.sparkSession.read.parquet(f"{tmp_path}/changes"),
            lines_df,
            tmp_path,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["changes"]


def test_upsert_does_not_shuffle_existing_rows(spark, table, sample_dir, capsys):
    upsert_records(
        spark.read.parquet(f"{sample_dir}/players.parquet"),
        table("players", [make_player(1)]),
    ).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_every_input_file_is_read_or_reported(spark, tmp_path, caplog):
    (tmp_path / "in" / "_later").mkdir(parents=True)
    for name in ("a.csv", "B.CSV", "_c.csv", "_later/d.csv", "notes.txt"):
        (tmp_path / "in" / name).write_text(f"{HEADER}\n1,1,1,70\n")
    lines_df = read_csv_lines(spark, tmp_path / "in")
    assert "notes.txt" in caplog.text
    unreadable_by_file = {
        row.file_name: row.verdict == "unreadable"
        for row in validate_files(lines_df).collect()
    }
    assert unreadable_by_file == {
        "a.csv": False,
        "B.CSV": False,
        "_c.csv": True,
        "_later/d.csv": True,
    }
    assert ingest_files(lines_df, tmp_path / "out").count() == 2
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/files")
    assert_same_rows(
        quarantined_df,
        [("_c.csv", "unreadable_name", 0), ("_later/d.csv", "unreadable_name", 0)],
    )


def test_csv_directory_loads_with_columns_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"id,x,empty,id\n{2**53 + 1},inf,,9\n\nNA,-1.5e1\n")
    (tmp_path / "B.CSV").write_bytes("﻿note,id\r\n \\n , +7 \r\n".encode())
    df = load_dataset(spark, tmp_path).rows
    assert df.dtypes == [
        ("id", "bigint"),
        ("note", "string"),
        ("x", "double"),
        ("empty", "double"),
    ]
    assert_same_rows(
        df.drop("empty"),
        [(2**53 + 1, None, float("inf")), (None, None, -15.0), (7, " \\n ", None)],
    )


def test_multiline_fields_are_preserved_across_file_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_tables, "LINES_PER_STRETCH", 7)
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices('",\n\n\ré \\', k=rng.randint(1, 40))))
        for i in range(200)
    ]
    with open(tmp_path / "raw.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("id", "two\nlines"), *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = load_dataset(spark, tmp_path / "raw.csv").rows
    assert df.columns == ["id", "two\nlines"]
    assert_same_rows(df, rows)


def test_multiline_csv_loads_with_at_most_four_scans_and_one_inspection(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "raw.csv").write_text("id,note\n" + '1,"a\nb"\n' * 500)
    row_counters = []
    inspect_calls = []
    original_inspect = csv_tables.inspect_files

    def checkpoint_with_counter(text_df):
        counted_df, lines_read = with_row_counter(checkpointed(text_df))
        row_counters.append(lines_read)
        return counted_df

    def spy_inspect_files(records, **kwargs):
        inspect_calls.append(records)
        return original_inspect(records, **kwargs)

    monkeypatch.setattr(text_files, "checkpointed", checkpoint_with_counter)
    monkeypatch.setattr(csv_tables, "inspect_files", spy_inspect_files)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert_same_rows(load_dataset(spark, tmp_path).rows, [(1, "a\nb")] * 500)
    assert row_counters[0].value <= 4 * 1001
    assert len(inspect_calls) == 1


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_long_short_empty_and_duplicate_records_load_across_chunks(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(csv_tables, "LINES_PER_STRETCH", 3)
    long_field = "a" + "\n" * 9 + "b"
    (tmp_path / "full.csv").write_text(
        "id,note,more\n" + f'1,"{long_field}","c\nd"\n' * 2 + ",,\n"
    )
    (tmp_path / "short.csv").write_text('id,note,more\n2\n\n3,"e\n""\nf"\nNA,NULL\n')
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        df = load_dataset(spark, tmp_path).rows
    short_rows = [(2.0, None, None), (3.0, 'e\n"\nf', None)]
    assert_same_rows(
        df, [(1.0, long_field, "c\nd"), (None, None, None)] * 2 + short_rows
    )


def test_quotes_in_unquoted_fields_do_not_merge_lines(spark, tmp_path):
    (tmp_path / "raw.csv").write_text('id,height\n1,71"\n2,68"\n3,70"\n')
    assert_same_rows(
        load_dataset(spark, tmp_path).rows, [(1, '71"'), (2, '68"'), (3, '70"')]
    )


@pytest.mark.parametrize(
    ("contents", "message"),
    [
        ({"a.csv": '\r\n1,"a\n'}, "a.csv: no_header"),
        ({"a.csv": 'id,note\n1","a\n'}, "a.csv: unclosed_quote"),
        ({"a.csv": 'id\n"a\nb"\n', "_b.csv": "id\n1\n"}, "_b.csv: unreadable_name"),
    ],
)
def test_invalid_dataset_error_includes_file_name_and_reason(
    spark, tmp_path, contents, message
):
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(DataError, match=message):
        load_dataset(spark, tmp_path)
