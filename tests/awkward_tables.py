"""Generate a small dataset of edge-case rows. All data is synthetic, including the corrupt text."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import NAN
from txrisk.schema import (
    FEED_SCHEMA,
    LEDGER_SCHEMA,
    MODEL_FEATURES,
    REQUEST_SCHEMA,
    REQUIRED_COLUMNS,
    RFM_FEATURES,
)

# This local time does not exist in the test session's time zone (DST gap).
SKIPPED_HOUR = datetime(2024, 3, 10, 2, 30)

_STRING_VALUES = [
    "web",
    "Web",
    " web",
    "",
    "Other",
    "nan",
    "caf\xe9",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "it's",
    'a,"b"',
]
_STRING_VALUES += ["${x}\\", "a.b`c", None, "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
_NUMBER_FIELDS = ["12", " 7 ", "-3.5", "+.5", "2.5e3", "1.0"]
_NUMBER_FIELDS += ["1e999", '"1,250.00"', "--3", "1d", "NA", '"N/A"', "", "inf"]
_CLUSTER_CENTERS = {
    7: (5.0, 8.0, 900.0),
    2: (60.0, 1.0, 0.0),
    9: (5.0, 8.0, 900.0),
    4: (0.0, 99.0, 0.0),
}
_TIME_FIELDS = [
    "2024-03-10T02:30:00Z",
    '"2024-02-29T23:59:59Z"',
    "2023-02-29T10:00:00Z",
    "2024-01-15",
    "NULL",
    "soon",
]
_TEXT_FIELDS = [
    "web",
    " web ",
    '"a,b"',
    '"say ""hi"""',
    '""',
    "NaN",
    "007",
    "back\\slash",
    "#1",
    "café",
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all tables that the queries read."""
    rng = random.Random(7)
    ledger = [_random_transaction(rng, f"t{index}") for index in range(400)]
    ledger += rng.sample(ledger, 20) + [ledger[3]] * 200
    feed = [
        _random_transaction(rng, f"t{rng.randrange(380, 460)}")
        | {
            "feed_id": index,
            "received_at": SKIPPED_HOUR + timedelta(hours=rng.randrange(0, 96, 8)),
        }
        for index in range(150)
    ]
    requests = [
        {
            "request_id": index,
            "received_at": SKIPPED_HOUR + timedelta(minutes=rng.randrange(-200, 200)),
            "body": body,
        }
        for index, body in enumerate(_make_request_bodies(rng))
    ]
    labels = {
        "account_id": [f"a{rng.randrange(70)}" for _ in range(80)],
        "is_high_risk": pa.array(
            [rng.choice([0, 0, 1, None]) for _ in range(80)], pa.int32()
        ),
    }
    reviews = {
        "review_id": list(range(200)),
        **{
            feature: [_random_number(rng) for _ in range(200)]
            for feature in MODEL_FEATURES
        },
        "is_high_risk": pa.array(
            [rng.choice([0, 0, 0, 1, 1, 2, None]) for _ in range(200)], pa.int32()
        ),
    }
    centers = [
        {"cluster_id": cluster_id}
        | {f"{f}_center": center for f, center in zip(RFM_FEATURES, centroid)}
        | {f"{f}_scale": scale for f, scale in zip(RFM_FEATURES, (20.0, 5.0, 9000.0))}
        for cluster_id, centroid in _CLUSTER_CENTERS.items()
    ]
    tables = {
        "ledger": pa.Table.from_pylist(ledger, to_arrow_schema(LEDGER_SCHEMA)),
        "ledger_feed": pa.Table.from_pylist(feed, to_arrow_schema(FEED_SCHEMA)),
        "score_requests": pa.Table.from_pylist(
            requests, to_arrow_schema(REQUEST_SCHEMA)
        ),
        "ledger_csv": pa.Table.from_pylist(_make_export_lines(rng)),
        "account_labels": pa.table(labels),
        "reviewed_requests": pa.table(reviews),
        "model_versions": pa.Table.from_pylist(
            [
                _make_model_row(3, 0.4),
                _make_model_row(1, 0.0),
                _make_model_row(8, 0.4),
                _make_model_row(2, -90.0),
            ]
        ),
        "segment_centers": pa.Table.from_pylist(centers),
        "variable_definitions": pa.table(
            {
                "column_name": _STRING_VALUES + [None],
                "definition": ["a\nb\r\n c "] + _STRING_VALUES,
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _random_number(rng: random.Random) -> float | None:
    return rng.choice(
        [
            None,
            NAN,
            0.0,
            500.0,
            500.0,
            -40.25,
            *(round(rng.lognormvariate(5, 2), 2) for _ in range(8)),
        ]
    )


def _random_transaction(rng: random.Random, transaction_id: str) -> dict:
    account_id = rng.choice(
        [
            None,
            "",
            "hot",
            "hot",
            "hot",
            "timeless",
            *(f"a{rng.randrange(60)}" for _ in range(6)),
        ]
    )
    start_time = SKIPPED_HOUR - timedelta(
        days=rng.randrange(-3, 100),
        microseconds=rng.choice([0, 1, rng.randrange(10**11)]),
    )
    row = {name: rng.choice(_STRING_VALUES) for name in LEDGER_SCHEMA.names}
    return row | {
        "transaction_id": transaction_id,
        "account_id": account_id,
        "currency_code": "XQM",
        "amount": None if account_id == "timeless" else _random_number(rng),
        "value": _random_number(rng),
        "transaction_start_time": (
            None if account_id == "timeless" or rng.random() < 0.05 else start_time
        ),
        "fraud_result": rng.choice([0, 0, 0, 0, 1, None]),
    }


def _make_request_bodies(rng: random.Random) -> list[str | None]:
    values = [0, 3, 12.5, "12.5", "1e2", 4000, 90] * 6 + [
        -1,
        None,
        "NaN",
        "many",
        True,
        [1],
        {"a": 1},
        "",
    ]
    bodies = [
        json.dumps({"features": {f: rng.choice(values) for f in MODEL_FEATURES}})
        for _ in range(80)
    ]
    valid = json.dumps(
        {"features": dict.fromkeys(MODEL_FEATURES, 0), "other": {"features": 1}},
        indent=1,
    )
    malformed = [None, "", "null", "{}", '{"features": {}}', '{"features": 5}']
    malformed += [f"[{valid}]", valid[:-1], valid + "x", valid + "]"]
    return [
        *bodies,
        *malformed,
        valid,
        valid,
        f"{valid},{valid}",
        valid.replace('"', "'"),
        valid.replace("amount", "Amount"),
    ]


def _make_export_lines(rng: random.Random) -> list[dict]:
    def random_field(column: str) -> str:
        if column in ("amount", "value", "fraud_result"):
            return rng.choice(_NUMBER_FIELDS)
        return rng.choice(
            _TIME_FIELDS if column == "transaction_start_time" else _TEXT_FIELDS
        )

    def make_csv_lines(columns: list[str], header_format: str = "{}") -> list[str]:
        header = ",".join(map(header_format.format, columns))
        lines = [",".join(map(random_field, columns)) for _ in range(40)]
        return [
            header,
            *lines,
            "",
            "  ",
            lines[0],
            lines[1] + ",",
            "short,line",
            header,
        ]

    exports = {
        "full.csv": make_csv_lines(LEDGER_SCHEMA.names),
        "quoted and reordered.csv": make_csv_lines(
            [*reversed(REQUIRED_COLUMNS), "note, free"], '"{}"'
        ),
        "incomplete.csv": make_csv_lines(["Amount", "value", "account_id"]),
        "header_only.csv": [",".join(REQUIRED_COLUMNS)],
        "typed.csv": [
            "amount,value,fraud_result,country_code,channel_id",
            "1,1.5, 1 ,901,",
            "+2,2,NA,902,NULL",
        ],
    }
    numbered_lines = [
        (name, line_no, text)
        for name, lines in exports.items()
        for line_no, text in enumerate(lines, 1)
    ]
    rng.shuffle(numbered_lines)
    return [
        dict(zip(("line_id", "file_name", "line_no", "line_text"), (i, *line)))
        for i, line in enumerate(numbered_lines)
    ]


def _make_model_row(version: int, weight: float) -> dict:
    base_params = {"mean": 100.0, "scale": 700.0, "weight": weight}
    feature_params = {
        f"{f}_{param}": value * 1.37**i
        for i, f in enumerate(MODEL_FEATURES)
        for param, value in base_params.items()
    }
    return {
        "model_version": version,
        "model_name": f"model {version}",
        "intercept": 0.0,
        **feature_params,
    }
