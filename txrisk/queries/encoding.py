"""Categorical features: binning, one-hot encoding, weight of evidence (WoE) and drift."""

from pyspark.sql import DataFrame, SparkSession

from txrisk import defaults
from txrisk.functions.sql import literal
from txrisk.operators.evidence import compute_psi, rank_information_values, compute_woe
from txrisk.plans.feature_matrix import MATRIX_NUMERIC_COLUMNS, build_feature_matrix
from txrisk.plans.preparation import PreparationConfig, prepare_ledger
from txrisk.queries.preprocessing import fit_and_transform_feed
from txrisk.queries.sql_parts import (
    STDDEV_OR_ONE_TEMPLATE,
    HISTORY_CTE,
    bin_categories_sql,
    render_per_column,
    pearson_sql,
    unpivot_sql,
)
from txrisk.schema import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    OPTIONAL_COLUMNS,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
)
from txrisk.session import new_work_folder
from txrisk.sources.tables import read_table
from txrisk.stages import CategoryBinner, OneHotEncoder, WoeEncoder
from txrisk.stages.persistence import fit_and_save

BINNED_COLUMNS = tuple(defaults.TOP_CATEGORY_COUNTS)
ENCODED_COLUMNS = (
    "account_id",
    "country_code",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
    "pricing_strategy",
)
RANKED_COLUMNS = (*ENCODED_COLUMNS, "currency_code")

_CLIPPED_PROPORTION_TEMPLATE = (
    "least(greatest(@ / sum(@) OVER (PARTITION BY feature), 1e-10), 1 - 1e-10)"
)
_WOE_CTES = f"""
counts AS (
    SELECT column_name AS feature, x AS category, count(*) FILTER (fraud_result = 1) AS n_events,
           count(*) FILTER (fraud_result = 0) AS n_non_events
    FROM ({unpivot_sql("ledger", RANKED_COLUMNS, "VARCHAR", ", fraud_result")})
    WHERE x IS NOT NULL AND fraud_result IN (0, 1) GROUP BY 1, 2),
weights AS (
    SELECT *, {render_per_column(_CLIPPED_PROPORTION_TEMPLATE, ["n_events"])} AS pe, {render_per_column(_CLIPPED_PROPORTION_TEMPLATE, ["n_non_events"])} AS pn, ln(pe / pn) AS woe FROM counts
    WHERE feature IN (SELECT feature FROM counts GROUP BY 1 HAVING sum(n_events) > 0 AND sum(n_non_events) > 0))"""


def bin_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace feed categories that are not among the most frequent in the history with 'Other'."""
    return fit_and_transform_feed(spark, data_dir, CategoryBinner(), BINNED_COLUMNS)


BIN_TOP_CATEGORIES_SQL = f"SELECT feed_id, {', '.join(BINNED_COLUMNS)} FROM ({bin_categories_sql('ledger_feed', 'ledger')})"


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's active one-hot indices. The index-to-name mapping is saved with the encoder."""
    ledger = read_table(spark, data_dir, "ledger").select(
        TRANSACTION_ID_COL, *CATEGORICAL_COLUMNS
    )
    (encoder,) = fit_and_save(
        OneHotEncoder(), ledger, new_work_folder(spark, "one-hot-encoder")
    ).stages
    encoded = encoder.with_positions(ledger)
    return encoded.selectExpr(
        TRANSACTION_ID_COL, f"{encoder.n_indicators} AS n_indicators", "true_positions"
    )


ONE_HOT_ENCODE_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ledger),
cells AS ({unpivot_sql("numbered", CATEGORICAL_COLUMNS, "VARCHAR", ", row_no, transaction_id")}),
levels AS (
    SELECT column_name, x FROM cells WHERE x IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY x) > 1
    UNION ALL SELECT unnest({list(CATEGORICAL_COLUMNS)}), NULL),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, column_name), x NULLS LAST)
               - 1)::INTEGER AS place
    FROM levels)
SELECT transaction_id, (SELECT count(*)::INTEGER FROM indicators) AS n_indicators,
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS true_positions
FROM cells c LEFT JOIN indicators i ON c.column_name = i.column_name AND c.x IS NOT DISTINCT FROM i.x
GROUP BY row_no, transaction_id"""


def transaction_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature matrix, and return it with a fixed schema.

    Dropped numeric columns are null, and active one-hot indicators are listed by name.
    """
    ledger = read_table(spark, data_dir, "ledger")
    matrix, indicators, dropped_columns = build_feature_matrix(
        ledger, new_work_folder(spark, "feature-matrix")
    )
    aliases = {column: f"flag_{index}" for index, column in enumerate(indicators)}
    name_alias_pairs = sorted(
        (f"{feature}_{'nan' if v is None else v}", aliases[c])
        for c, (feature, v) in indicators.items()
    )
    active_name_exprs = ", ".join(
        f"if({alias}, {literal(name)}, '')" for name, alias in name_alias_pairs
    )
    return matrix.toDF(
        *(aliases.get(column, column) for column in matrix.columns)
    ).selectExpr(
        TRANSACTION_ID_COL,
        *(
            f"double(NULL) AS {column}" if column in dropped_columns else column
            for column in MATRIX_NUMERIC_COLUMNS
        ),
        f"array_remove(array({active_name_exprs}), '') AS indicators",
    )


TRANSACTION_FEATURE_MATRIX_SQL = f"""
WITH {HISTORY_CTE},
logged AS (
    SELECT * REPLACE (abs(amount) AS amount), ln(abs(amount) + 1) AS amount_log FROM ({bin_categories_sql("history", "history")})),
strongest AS (
    SELECT NULL AS amount_r, abs({pearson_sql("value", "amount")}) AS value_r,
           greatest({render_per_column(f"abs({pearson_sql('fraud_result', '@')})", MATRIX_NUMERIC_COLUMNS[:2])}) AS fraud_result_r,
           greatest({render_per_column(f"abs({pearson_sql('amount_log', '@')})", MATRIX_NUMERIC_COLUMNS[:3])}) AS amount_log_r
    FROM logged),
scaled AS (
    SELECT * REPLACE (
        {render_per_column(f"(@ - (SELECT avg(@) FROM logged)) / (SELECT {STDDEV_OR_ONE_TEMPLATE} FROM logged) AS @", NUMERIC_COLUMNS)})
    FROM logged)
SELECT transaction_id, {render_per_column("if((SELECT @_r FROM strongest) > 0.7, NULL, @) AS @", MATRIX_NUMERIC_COLUMNS)},
       list_sort([name FOR name IN [
           {render_per_column("if(@ = (SELECT min(@) FROM logged), NULL, '@_' || coalesce(@, 'nan'))", CATEGORICAL_COLUMNS)}
       ] IF name IS NOT NULL]) AS indicators
FROM scaled"""


def model_ready_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each transaction: binning, imputation, capping, log transform, WoE encoding and scaling."""
    ledger = read_table(spark, data_dir, "ledger").drop(*OPTIONAL_COLUMNS)
    features = prepare_ledger(
        ledger,
        new_work_folder(spark, "model-ready"),
        PreparationConfig(grain="transaction"),
    )
    return features.drop(TIMESTAMP_COL, *CATEGORICAL_COLUMNS)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's WoE for fraud, including high-cardinality columns such as account id."""
    return compute_woe(read_table(spark, data_dir, "ledger"), RANKED_COLUMNS).drop(
        "contribution"
    )


WOE_TABLE_SQL = f"WITH {_WOE_CTES} SELECT * EXCLUDE (pe, pn) FROM weights"


def information_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categorical features by information value (IV) for fraud."""
    return rank_information_values(
        compute_woe(read_table(spark, data_dir, "ledger"), RANKED_COLUMNS)
    )


INFORMATION_VALUE_RANKING_SQL = f"""
WITH {_WOE_CTES}
SELECT *, (row_number() OVER (ORDER BY round(iv, 12) DESC, feature))::INTEGER AS iv_rank,
       CASE WHEN iv > 0.3 THEN 'strong' WHEN iv >= 0.1 THEN 'medium' WHEN iv >= 0.02 THEN 'weak' ELSE 'very_weak' END
           AS strength
FROM (SELECT feature, sum((pe - pn) * woe) AS iv FROM weights GROUP BY 1)"""


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed's categories and account ids with WoE values fitted on the history."""
    return fit_and_transform_feed(
        spark, data_dir, WoeEncoder(ENCODED_COLUMNS), ENCODED_COLUMNS
    ).drop(*ENCODED_COLUMNS)


WOE_ENCODE_SQL = f"""
WITH {_WOE_CTES}
SELECT feed_id,
       {render_per_column("coalesce((SELECT woe FROM weights WHERE feature = '@' AND category = @), 0) AS @_woe", ENCODED_COLUMNS)}
FROM ledger_feed"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of the binned categories between the history and the feed."""
    ledger = read_table(spark, data_dir, "ledger")
    feed = read_table(spark, data_dir, "ledger_feed")
    binner = CategoryBinner().fit(ledger)
    drift = compute_psi(
        binner.transform(ledger), binner.transform(feed), BINNED_COLUMNS
    )
    return drift.withColumnsRenamed({"n_history": "n_ledger", "n_batch": "n_feed"})


CATEGORY_DRIFT_SQL = f"""
WITH combined AS (
    SELECT false AS is_new, * FROM ({bin_categories_sql("ledger", "ledger")})
    UNION ALL BY NAME SELECT true AS is_new, * FROM ({bin_categories_sql("ledger_feed", "ledger")})),
counts AS (
    SELECT column_name AS feature, x AS category,
           count(*) FILTER (NOT is_new) AS n_ledger, count(*) FILTER (is_new) AS n_feed
    FROM ({unpivot_sql("combined", BINNED_COLUMNS, "VARCHAR", ", is_new")}) GROUP BY 1, 2),
shares AS (SELECT *, {render_per_column(_CLIPPED_PROPORTION_TEMPLATE, ["n_feed"])} AS p, {render_per_column(_CLIPPED_PROPORTION_TEMPLATE, ["n_ledger"])} AS q FROM counts)
SELECT * EXCLUDE (p, q), (p - q) * ln(p / q) AS contribution,
       sum((p - q) * ln(p / q)) OVER (PARTITION BY feature) AS feature_drift
FROM shares"""
