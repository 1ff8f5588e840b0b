"""Tests for CSV export ingestion, file I/O and the keyed table."""

import csv
import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    collect_by_key,
    capture_executed_plans,
    make_ledger_df,
    capture_rows_read,
    session_settings,
    collect_column,
)
from txrisk import ValidationError
from txrisk.frames import create_small_df
from txrisk.plans.ingest import ingest_exports
from txrisk.schema import LEDGER_SCHEMA, REQUIRED_COLUMNS
from txrisk.sources import files
from txrisk.sources.exports import Exports, coerce_types
from txrisk.sources.keyed_table import KeyedTable
from txrisk.sources.tables import read_data_dictionary, write_csv, write_table
from txrisk.sources.text_files import iter_csv_records

DEFAULT_FIELDS = dict.fromkeys(REQUIRED_COLUMNS, "x") | {
    "amount": "-2.5",
    "value": "3",
    "fraud_result": "1.0",
    "transaction_start_time": "2024-01-15T21:46:25Z",
}


def make_csv_line(columns, **overrides):
    return ",".join((DEFAULT_FIELDS | overrides)[column] for column in columns)


@pytest.fixture
def exports(tmp_path):
    """Write synthetic CSV exports, some deliberately malformed, and return their directory."""
    columns = REQUIRED_COLUMNS
    reversed_columns = REQUIRED_COLUMNS[::-1]
    contents = {
        "monday/day.csv": "\n".join(
            [
                ",".join(columns),
                make_csv_line(columns, transaction_id="t1"),
                "",
                make_csv_line(columns) + ",extra",
            ]
        ),
        "tuesday/day.csv": "\r\n".join(
            [
                "\N{BYTE ORDER MARK}" + ",".join(reversed_columns),
                make_csv_line(
                    reversed_columns, transaction_id="t2", channel_id='" a,""b"" "'
                ),
                "4,NA,t3",
            ]
        ),
        "other/no columns.csv": "amount\n1,2\n",
        "other/header.csv": ",".join(columns),
        "other/nothing.csv": "",
    }
    for name, content in contents.items():
        path = tmp_path / "exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(tmp_path / "exports")


def test_ingest_uses_per_file_headers_and_overwrites_on_rerun(spark, exports, output):
    ingest_exports(spark, exports, output, validate=False)
    ledger_df = ingest_exports(spark, exports, output)

    rows = collect_by_key(ledger_df, "transaction_id")
    assert ledger_df.schema == LEDGER_SCHEMA and set(rows) == {"t1", "t2", "t3"}
    assert (rows["t1"].amount, rows["t1"].fraud_result, rows["t1"].batch_id) == (
        -2.5,
        1,
        None,
    )
    assert (rows["t2"].channel_id, rows["t2"].transaction_start_time) == (
        ' a,"b" ',
        datetime(2024, 1, 15, 21, 46, 25),
    )
    assert (
        rows["t3"].value,
        rows["t3"].transaction_start_time,
        rows["t3"].account_id,
    ) == (4, None, None)
    assert dict(
        spark.read.parquet(f"{output}/files").select("file_name", "status").collect()
    ) == {
        "monday/day.csv": "passed",
        "tuesday/day.csv": "passed",
        "other/no%20columns.csv": "missing_columns",
        "other/header.csv": "empty",
        "other/nothing.csv": "empty",
    }
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert quarantine_df.collect() == [
        ("monday/day.csv", make_csv_line(REQUIRED_COLUMNS) + ",extra", "overlong")
    ]
    assert spark.read.parquet(f"{output}/quality").first().n_rows == 3
    assert "structure" in collect_column(
        spark.read.parquet(f"{output}/validation"), "check_name"
    )


def test_ingest_splits_large_file_and_converts_headers_to_snake_case(
    spark, tmp_path, output
):
    header = ",".join(column.title().replace("_", "") for column in REQUIRED_COLUMNS)
    lines = [
        make_csv_line(REQUIRED_COLUMNS, transaction_id=f"t{index}")
        for index in range(2000)
    ]
    (tmp_path / "big.csv").write_text("\n".join([header, *lines]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        ledger_df = ingest_exports(
            spark,
            str(tmp_path / "big.csv"),
            output,
            validate=False,
            snake_case_headers=True,
        )
    assert sorted(collect_column(ledger_df, "transaction_id")) == sorted(
        f"t{index}" for index in range(2000)
    )


def test_driver_and_distributed_header_reads_match(spark, exports):
    Path(exports, "late start.csv.gz").write_bytes(gzip.compress(b"\n \na,b\n1,2"))
    driver_headers = dict(Exports.from_folder(spark, exports).headers.collect())
    with session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "0"}
    ):
        assert_same_rows(
            Exports.from_folder(spark, exports).headers.collect(),
            driver_headers.items(),
        )
    assert (
        driver_headers["late%20start.csv.gz"] == ["a", "b"]
        and driver_headers["other/nothing.csv"] == []
    )


def test_header_discovery_reads_one_line_per_file(spark, tmp_path):
    for index in range(40):
        (tmp_path / f"{index}.csv").write_text(f"a,b{index}\n" + "1,2\n" * 500)
    with capture_rows_read(spark) as row_counts:
        headers = dict(
            Exports.from_folder(spark, str(tmp_path), multi_line=True).headers.collect()
        )
    assert headers == {f"{index}.csv": ["a", f"b{index}"] for index in range(40)}
    assert sum(row_counts) == 40


def test_distributed_header_read_handles_edge_cases(spark, tmp_path):
    # Synthetic test files, some deliberately corrupted.
    cases = {
        "blank.csv": (b"\n \t\r\n\n", []),
        "late.csv": (b" \n" * 5000 + b"a,b\n1,2", ["a", "b"]),
        "carriage_returns.csv": (b"\ra,b\r1,2", ["a", "b"]),
        "repeated.csv": (b"a,a,\na,a,\n", ["a", "a", ""]),
        "latin.csv": (
            b'\xe9,"b\xe9"\n1,2',
            ["\N{REPLACEMENT CHARACTER}", "b\N{REPLACEMENT CHARACTER}"],
        ),
    }
    for name, (content, _) in cases.items():
        (tmp_path / name).write_bytes(content)
    with session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "0"}
    ):
        headers = dict(Exports.from_folder(spark, str(tmp_path)).headers.collect())
    assert headers == {name: header for name, (_, header) in cases.items()}


def test_ingest_parses_csv_only_once(spark, exports, output):
    with capture_executed_plans(spark) as plans:
        ingest_exports(spark, exports, output, validate=False)
    csv_scan_plans = [plan for plan in plans if "Scan csv" in plan]
    assert csv_scan_plans and all(
        "InMemoryTableScan" in plan for plan in csv_scan_plans
    )


def test_written_csv_round_trips_through_ingest(spark, tmp_path, output):
    rows = [
        {"transaction_start_time": datetime(2024, 3, 10, 2, 30, 0, 5)},
        {"channel_id": 'a "b",\n\n c\r\nd'},
    ]
    write_csv(make_ledger_df(spark, rows), f"{tmp_path}/csv")
    loaded_df = ingest_exports(
        spark, f"{tmp_path}/csv", output, False, time_spellings=["iso"], multi_line=True
    )
    assert_same_rows(loaded_df.collect(), make_ledger_df(spark, rows).collect())


@pytest.mark.parametrize(
    ("multi_line", "loaded", "n_quarantined"),
    [(False, ["t3"], 3), (True, ["t2", "t3"], 1)],
)
def test_records_with_unbalanced_quotes_are_quarantined(
    spark, tmp_path, output, multi_line, loaded, n_quarantined
):
    channels = {"t1": '"never closed', "t2": '"two\nlines"', "t3": "web"}
    lines = [
        make_csv_line(REQUIRED_COLUMNS, transaction_id=txn_id, channel_id=channel)
        for txn_id, channel in channels.items()
    ]
    (tmp_path / "torn.csv").write_text("\n".join([",".join(REQUIRED_COLUMNS), *lines]))
    ledger_df = ingest_exports(
        spark, f"{tmp_path}/torn.csv", output, validate=False, multi_line=multi_line
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "file_name", "fault"
    )
    assert sorted(collect_column(ledger_df, "transaction_id")) == loaded
    assert (
        quarantine_df.collect() == [("torn.csv", "unbalanced_quotes")] * n_quarantined
    )


def test_unclosed_quote_at_eof_does_not_consume_following_lines():
    assert list(iter_csv_records(['a,"b\r', 'c"\r', 'd,"e', "f,g"])) == [
        'a,"b\r\nc"',
        'd,"e',
        "f,g",
    ]


def test_large_multiline_field_is_loaded_as_one_row(spark, tmp_path, output):
    rows = [
        {"channel_id": "\n".join(f'note {index}, "quoted"' for index in range(25_000))},
        {},
    ]
    write_csv(make_ledger_df(spark, rows), f"{tmp_path}/csv")
    loaded_df = ingest_exports(
        spark, f"{tmp_path}/csv", output, False, time_spellings=["iso"], multi_line=True
    )
    assert (loaded_df.count(), spark.read.parquet(f"{output}/quarantine").count()) == (
        2,
        0,
    )
    assert_same_rows(loaded_df.collect(), make_ledger_df(spark, rows).collect())


def test_lines_spilled_to_disk_are_preserved_for_closed_and_unclosed_quotes():
    # Synthetic test records, some with an unbalanced quote.
    inner_lines = [f"{index},\xe9\r{'x' * 1000}" for index in range(20_000)]
    assert list(iter_csv_records(['a,"b', *inner_lines, 'c",d', "e"])) == [
        "\n".join(['a,"b', *inner_lines, 'c",d']),
        "e",
    ]
    assert list(iter_csv_records(['a,"b', *inner_lines, 'c,"d', 'e"'])) == [
        'a,"b',
        *inner_lines,
        'c,"d\ne"',
    ]


def test_ingest_raises_without_loadable_input(spark, exports, output):
    with pytest.raises(FileNotFoundError):
        ingest_exports(spark, f"{exports}/absent", output)
    with pytest.raises(ValidationError, match="No export"):
        ingest_exports(spark, f"{exports}/other", output)
    assert not files.exists(spark, f"{output}/ledger")


def test_coerce_types_skips_missing_columns(spark):
    raw_df = create_small_df(
        spark, [("1.0", "1.0")], "fraud_result string, note string"
    )
    assert coerce_types(raw_df).collect() == [(1, "1.0")]


def test_written_csv_round_trips_through_stdlib_parser(spark, tmp_path):
    rows = [
        (' a,"b"\\ ', datetime(2024, 3, 10, 2, 30, 0, 123456)),
        ("two\nlines", datetime(2024, 1, 1)),
    ]
    write_csv(
        create_small_df(spark, rows, "text string, time timestamp_ntz"),
        str(tmp_path / "out"),
    )
    records = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="") as file:
            records += csv.DictReader(file)
    assert_same_rows(
        [
            (record["text"], datetime.fromisoformat(record["time"]))
            for record in records
        ],
        rows,
    )


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_write_refuses_to_overwrite_unrelated_directory(spark, tmp_path, write):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "kept.txt").touch()
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path / "input"))
    assert (tmp_path / "input" / "kept.txt").exists()


def test_data_dictionary_preserves_text(spark, tmp_path):
    rows = [("amount", 'Signed,\n"net" \\ sum '), ("amount", ""), (" x", "NA")]
    with (tmp_path / "dictionary.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("column_name", "definition"), *rows])
    assert read_data_dictionary(spark, str(tmp_path / "dictionary.csv")).collect() == [
        (a, b or None) for a, b in rows
    ]


def test_missing_data_dictionary_returns_empty_df_and_warns(spark, output, caplog):
    assert read_data_dictionary(spark, output).count() == 0
    assert "No data dictionary" in caplog.text


def pairs(spark, *rows):
    return create_small_df(spark, rows, "id string, n int")


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, output):
    table = KeyedTable(spark, output, "id", max_change_sets=3)
    expected = {}
    for n, keys in enumerate(
        [("a", "b", None), ("a",), ("a", None), ("c",), ("b", "c")]
    ):
        table.upsert(pairs(spark, *[(key, n) for key in keys]))
        expected |= dict.fromkeys(keys, n)
        assert_same_rows(table.read().collect(), expected.items())
    assert len(table.obsolete_folders()) == 4


def test_keyed_table_ignores_uncommitted_writes(spark, output):
    table = KeyedTable(spark, output, "id")
    assert not table.exists()
    table.replace(pairs(spark, ("a", 1)))
    pairs(spark, ("a", 2)).write.parquet(f"{output}/0000000002-changes")
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(1).selectExpr("'a' AS id", "int(raise_error('stopped')) AS n")
        )
    assert table.read().collect() == [("a", 1)]
    table.upsert(pairs(spark, ("a", 3)))
    assert table.read().collect() == [("a", 3)]


def numbered_table(spark, path, **options):
    table = KeyedTable(spark, path, "id", **options)
    table.replace(spark.range(1000).selectExpr("string(id) AS id", "0 AS n"))
    return table


def test_keyed_table_read_does_not_shuffle_snapshot(spark, output, capsys):
    table = numbered_table(spark, f"{output} with spaces")
    table.upsert(pairs(spark, ("7", 1), (None, 1)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.read().explain()
        assert (
            table.read().groupBy().sum("n").first() == (2,)
            and table.read().count() == 1001
        )
    snapshot_plan, changes_plan = capsys.readouterr().out.split("Bucketed: true")
    assert (
        "SortMergeJoin" in snapshot_plan
        and "Exchange" not in snapshot_plan
        and "Exchange" in changes_plan
    )


def test_keyed_table_compacts_small_change_sets_without_rewriting_snapshot(
    spark, output
):
    table = numbered_table(spark, output, max_change_sets=2)
    for n in range(1, 5):
        table.upsert(pairs(spark, ("0", n), (str(n), n)))
    assert dict(table.read().filter("n > 0").collect()) == {
        "0": 4,
        "1": 1,
        "2": 2,
        "3": 3,
        "4": 4,
    }
    assert table.obsolete_folders() and all(
        folder.endswith("changes") for folder in table.obsolete_folders()
    )
