"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, session_settings
from txrisk.operators import profile
from txrisk.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from txrisk.operators.requests import check_requests
from txrisk.plans.request_scoring import ServedModel
from txrisk.queries import accounts, encoding, evaluation, exploration, labels
from txrisk.session import get_shared_dir
from txrisk.sources.tables import read_table

NO_BROADCAST = {BROADCAST_LIMIT_SETTING: "0", "spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows share one hot key and another third have a null key."""
    return spark.range(0, 60_000, 1, 40).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_facts, how):
    lookup_df = spark.range(30_010).selectExpr("id % 30000 AS key", "id AS payload")
    with session_settings(spark, NO_BROADCAST):
        salted_rows = Lookup.of(lookup_df).join_to(skewed_facts, "key", how).collect()
    assert_same_rows(salted_rows, skewed_facts.join(lookup_df, "key", how).collect())


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, skewed_facts):
    with session_settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = Lookup.of(spark.range(100).toDF("key")).join_to(skewed_facts, "key")
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) < 60_000 / 8


def test_small_lookup_is_broadcast_without_shuffling_ledger(spark, small_dir, plan_of):
    plan = plan_of(labels.attach_rfm_features(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [accounts.rfm_features, accounts.customer_features, accounts.rfm_trailing_windows],
)
def test_account_features_use_one_shuffle_with_partial_aggregation_and_column_pruning(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("Exchange") == 1 and "partial_" in plan
    assert not re.search(
        "ObjectHashAggregate|SortAggregate|Python|product_category", plan
    )


def test_top_values_apply_partial_window_group_limit(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .*20, Partial",
        plan_of(exploration.top_values(spark, small_dir)),
    )


def test_top_values_partition_count_scales_with_table_size(spark, plan_of):
    def get_num_partitions(n_rows):
        plan = plan_of(
            profile.top_text_values(
                spark.range(n_rows).selectExpr("string(id) AS a", "string(-id) AS b")
            )
        )
        return int(
            re.search(
                r"hashpartitioning\(column_name#\d+, category#\d+, (\d+)\)", plan
            )[1]
        )

    assert get_num_partitions(600_000_000) == 2 * get_num_partitions(300_000_000)


def test_woe_table_scans_ledger_once(spark, small_dir, plan_of):
    woe_df = encoding.woe_table(spark, small_dir)
    woe_df.collect()
    assert plan_of(woe_df).split("Initial Plan")[0].count("FileScan") == 1


def test_scores_are_not_reshuffled_after_range_partitioning(spark, small_dir, plan_of):
    downstream_plan = plan_of(evaluation.roc_auc(spark, small_dir)).split(
        "Exchange rangepartitioning"
    )[0]
    assert "Exchange" not in downstream_plan.rpartition("partial_sum")[2]


def test_scoring_parses_each_body_once_and_never_shuffles(spark, small_dir, plan_of):
    model = ServedModel.from_table(read_table(spark, small_dir, "model_versions"))
    plan = plan_of(
        model.respond(
            check_requests(read_table(spark, small_dir, "score_requests")).filter(
                "is_valid"
            )
        )
    )
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
