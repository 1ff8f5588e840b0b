"""Test reports on small inputs against hand-computed expected values."""

import math

from tests.support import NAN, assert_same_rows, make_single_column_df, make_ledger_df
from txrisk.frames import create_small_df
from txrisk.operators.evidence import compute_psi
from txrisk.operators.export_checks import coercion_report, type_report
from txrisk.operators.outliers import fraud_by_amount_band
from txrisk.operators.profile import preview
from txrisk.operators.quality import missing_values
from txrisk.operators.segments import (
    StoredSegments,
    count_segment_migrations,
    label_crosstab,
    profile_segments,
)
from txrisk.sources.exports import Exports


def test_fraud_by_amount_band(spark):
    # Sixteen zeros and one 17 have mean 1 and standard deviation 4, so 17 has a z-score of 4.
    rows = [{"amount": 0.0}] * 14 + [
        {"amount": 0.0, "fraud_result": result} for result in (1, None)
    ]
    rows += [{"amount": 17.0, "fraud_result": 1}, {"amount": NAN}, {"amount": None}]
    assert_same_rows(
        fraud_by_amount_band(make_ledger_df(spark, rows)).collect(),
        [
            ("ordinary", 16, 1, 0.0625, 0.5),
            ("extreme", 1, 1, 1.0, 0.5),
            ("unknown", 2, 0, 0.0, 0.0),
        ],
    )


def test_compute_psi(spark):
    psi_df = compute_psi(
        make_single_column_df(spark, [*"aabb", None], "string"),
        make_single_column_df(spark, "aaab", "string"),
        ["x"],
    )
    total_psi = math.log(3) / 4
    assert_same_rows(
        psi_df.collect(),
        [
            ("x", "a", 2, 3, math.log(1.5) / 4, total_psi),
            ("x", "b", 2, 1, math.log(2) / 4, total_psi),
        ],
    )


def test_count_segment_migrations(spark):
    frequency_segments = StoredSegments(
        {0: [(0, 1e9), (1, 1), (0, 1e9)], 1: [(0, 1e9), (4, 1), (0, 1e9)]}
    )
    ledger_df, batch_df = (
        make_ledger_df(spark, [{"account_id": account_id} for account_id in ids])
        for ids in ("abccc", "aad")
    )
    assert_same_rows(
        count_segment_migrations(ledger_df, batch_df, frequency_segments).collect(),
        [
            ("0", "0", 1, 0.5),
            ("0", "1", 1, 0.5),
            ("1", "1", 1, 1.0),
            ("new", "0", 1, 1.0),
        ],
    )


def test_profile_segments(spark):
    rows = [(0, 1, 2, 10.0), (0, 2, 4, 40.0), (0, 6, 6, 70.0), (1, 9, 1, -5.0)]
    accounts_df = create_small_df(
        spark,
        rows,
        "cluster_id long, recency_days long, frequency long, monetary_total double",
    )
    assert profile_segments(accounts_df).collect() == [
        (0, 3, 75, 3, 1, 6, 4, 2, 2, 6, 40, 30, 10, 70),
        (1, 1, 25, 9, 9, 9, 1, None, 1, 1, -5, None, -5, -5),
    ]


def test_label_crosstab(spark):
    accounts_df = create_small_df(
        spark, [(0, 0), (0, 0), (0, 1), (2, 1)], "cluster_id long, is_high_risk int"
    )
    assert_same_rows(
        label_crosstab(accounts_df).collect(),
        [("0", 2, 1, 3), ("2", 0, 1, 1), ("All", 2, 2, 4)],
    )


def test_preview(spark):
    df = create_small_df(
        spark,
        [(None, "a"), (2, "a"), (1, "a"), (1, "B"), (1, "a")],
        "time int, id string",
    )
    assert preview(df, ["time", "id"], 4).collect() == [
        (1, 1, "B"),
        (2, 1, "a"),
        (3, 1, "a"),
        (4, 2, "a"),
    ]


def test_missing_values(spark):
    rows = [(NAN, None, ""), (None, None, " "), (None, "x", ""), (0.0, "", "")]
    report_df = missing_values(
        create_small_df(spark, rows, "mostly double, half string, blank string")
    )
    assert report_df.collect() == [("mostly", 3, 75, True), ("half", 2, 50, False)]


def test_type_and_coercion_reports(spark):
    # Synthetic export that deliberately includes invalid values and one line with too many fields.
    lines = [
        "amount,value,fraud_result,channel_id",
        '2.5e3,"1,250.00", 1 ,NA',
        "7,3,0.5",
        ",N/A,1.0,",
        "x,x,x,x,x",
    ]
    numbered_lines = [("f", line_no, text) for line_no, text in enumerate(lines, 1)]
    lines_df = create_small_df(
        spark, numbered_lines, "file_name string, line_no int, line_text string"
    )
    exports = Exports.from_numbered_lines(lines_df)
    assert type_report(exports).collect() == [
        ("f", "amount", "float", "float", True),
        ("f", "channel_id", "text", "none", False),
        ("f", "fraud_result", "integer", "float", False),
        ("f", "value", "float", "text", False),
    ]
    expected_losses = [
        ("f", "amount", 1, 2, 0),
        ("f", "value", 1, 1, 1),
        ("f", "fraud_result", 0, 2, 1),
    ]
    assert coercion_report(exports).collect() == expected_losses
