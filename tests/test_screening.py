"""Test account feature screening against a NumPy/pandas reference implementation."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import make_ledger_df, run_sql
from txrisk import ValidationError
from txrisk.frames import create_small_df
from txrisk.plans.screening import screen_account_features
from txrisk.queries import accounts
from txrisk.sources.tables import read_table


def reference_vif(features, feature, selected):
    design_matrix = np.column_stack(
        [
            np.ones(len(features)),
            features[[name for name in selected if name != feature]],
        ]
    )
    residuals = (
        features[feature]
        - design_matrix @ np.linalg.lstsq(design_matrix, features[feature])[0]
    )
    return features[feature].var() / residuals.var()


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_feature_ranking_and_selection_match_reference(spark, request, folder, output):
    data_dir = request.getfixturevalue(folder)
    columns, rows = run_sql(
        f"""SELECT * EXCLUDE (account_id) FROM ({accounts.CUSTOMER_FEATURES_SQL})
            JOIN (SELECT account_id, max(is_high_risk) AS y FROM account_labels WHERE is_high_risk IN (0, 1) GROUP BY 1)
            USING (account_id)""",
        data_dir,
    )
    features = pd.DataFrame(rows, columns=columns, dtype=float)
    y, features = features.pop("y"), features.fillna(features.mean()).round(6)
    woes, ivs = {}, {}
    for feature, column in features.items():
        bins = 5 * (column.rank(method="min") - 1) // len(column)
        shares = pd.crosstab(bins, y, normalize="columns").clip(1e-10, 1 - 1e-10)
        woes[feature] = np.log(shares[1] / shares[0])
        ivs[feature] = (shares[1] - shares[0]) @ woes[feature]
    selected, statuses = [], {}
    for feature in sorted(ivs, key=lambda name: (-round(ivs[name], 12), name)):
        is_selected = ivs[feature] >= 0.02 and all(
            reference_vif(features, f, [*selected, feature]) < 5
            for f in [*selected, feature]
        )
        statuses[feature] = (
            "weak"
            if ivs[feature] < 0.02
            else "selected" if is_selected else "collinear"
        )
        selected += [feature] if is_selected else []

    tables = (
        read_table(spark, data_dir, name) for name in ("ledger", "account_labels")
    )
    assert screen_account_features(*tables, output).collect() == [
        (
            f,
            len(woes[f]),
            approx(ivs[f]),
            status,
            approx(reference_vif(features, f, selected)) if f in selected else None,
        )
        for f, status in statuses.items()
    ]
    trends = {
        row.feature: row.is_monotonic
        for row in spark.read.parquet(f"{output}/trends").collect()
    }
    assert trends == {
        f: woe.is_monotonic_increasing or woe.is_monotonic_decreasing
        for f, woe in woes.items()
    }
    assert spark.read.parquet(f"{output}/accounts").columns == [
        "account_id",
        "is_high_risk",
        *selected,
    ]


def test_screening_requires_both_classes(spark, output):
    single_class_df = create_small_df(
        spark, [("a", 1)], "account_id string, is_high_risk int"
    )
    with pytest.raises(ValidationError, match="both classes"):
        screen_account_features(make_ledger_df(spark, [{}]), single_class_df, output)
