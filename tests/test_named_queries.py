"""Tests that the named queries handle empty input and produce scalable physical plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from swipebeat.operators.card_profiles import compute_card_limits
from swipebeat.plans import charts, feed, feed_sql, social
from swipebeat.plans.card_inputs import CardInputs
from swipebeat.plans.catalog import named_queries
from tests.comparing import assert_matches_sql, physical_plan

EXPECTED_ROW_COUNTS = {
    "card_input_audit": 8,
    "classifier_depth_tuning": 12,
    "classifier_feature_comparison": 5,
    "fraud_rule_evaluation": 4,
    "fraud_threshold_sweep": 27,
    "label_confusion_matrix": 3,
    "split_leakage_comparison": 2,
    "trending_versus_most_played": 7,
}


@pytest.mark.parametrize("name", named_queries())
def test_query_avoids_expensive_operators_and_runs_on_empty_tables(
    spark, empty_dir, name, monkeypatch
):
    """Check the plan of every write too, since many queries just return a scan of their output."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    result_df = named_queries()[name](spark, empty_dir)
    for plan in [*plans, physical_plan(result_df)]:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
        )
    assert len(result_df.collect()) == EXPECTED_ROW_COUNTS.get(name, 0)


def test_streaming_multi_file_raw_table_matches_single_file(spark, small_dir, tmp_path):
    messages_df = CardInputs(spark, small_dir).messages()
    messages_df.repartition(3).write.parquet(str(tmp_path / "pos_messages.parquet"))
    counts_df = feed.stream_message_counts(spark, str(tmp_path))
    assert_matches_sql(counts_df, small_dir, feed_sql.STREAM_MESSAGE_COUNTS)


def test_card_limits_apply_window_group_limit_before_single_shuffle(spark, small_dir):
    inputs = CardInputs(spark, small_dir)
    plan = physical_plan(
        compute_card_limits(inputs.empty_store().history.upsert(inputs.history()))
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .*10, Partial", plan)
    assert "EqualTo(status,GENUINE)" in plan
    assert "pos_id" not in plan


def test_filters_do_not_duplicate_json_parsing(spark, small_dir):
    transactions_df = (
        CardInputs(spark, small_dir)
        .transactions()
        .where("amount > 1 AND card_id != ''")
    )
    assert physical_plan(transactions_df).count("from_json(ArrayType") == 1


def test_trend_scores_use_two_shuffles_and_no_join(spark, small_dir):
    plan = physical_plan(charts.song_trend_scores(spark, small_dir))
    assert plan.count("Exchange") == 2
    assert "Join" not in plan


def test_profile_words_pushes_down_confidence_filter_and_prunes_columns(
    spark, small_dir, configured
):
    configured({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(social.profile_words(spark, small_dir))
    assert "EqualTo(gender_confidence,1.0)" in plan
    assert "description" not in plan
    assert "Exchange" not in plan
