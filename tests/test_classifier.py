"""Tests for data splits, features, tree models and metrics. Profiles built here are synthetic."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, count, count_if, explode, expr

from swipebeat.models.classifier import FOREST_PARAMS, TREE_PARAMS, WordClassifier
from swipebeat.models.experiments import split_by_profile, train_classifiers
from swipebeat.models.word_encoding import WordEncoding, encode_word_features
from swipebeat.operators import metrics
from swipebeat.operators.social import (
    LABELS,
    predict_by_majority_vote,
    train_test_split,
)
from swipebeat.plans import social, social_sql
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted_rows, run_sql


def create_words_df(spark, *rows):
    """Create a cached DataFrame of word rows from (word, label, sidebar_color) tuples."""
    schema = (
        "profile_id long, word_no int, word string, label string, sidebar_color string, "
        "link_color string"
    )
    return spark.createDataFrame(
        [(n, 1, *row, None) for n, row in enumerate(rows)], schema
    ).cache()


@pytest.fixture(scope="module")
def words(medium_dir):
    return run_sql(medium_dir, social_sql.PROFILE_WORDS).fetchall()


def test_split_is_approximately_70_30_per_label(spark, large_dir):
    split = social.profile_train_test_split(spark, large_dir)
    sizes = split.rollup("label").agg(
        count("*"), count_if(col("split_name") == "train")
    )
    for _, total, train in sizes.collect():
        assert abs(train - 0.7 * total) <= 2 * math.sqrt(total) + 1


def test_split_is_independent_of_other_rows_and_row_order(spark):
    full_split = set(train_test_split(spark.range(500).toDF("profile_id")).collect())
    subset_df = spark.range(499, 0, -3).repartition(5).toDF("profile_id")
    assert set(train_test_split(subset_df).collect()) < full_split


def test_rare_and_null_values_are_encoded_as_other(spark):
    rows = [
        ("b", "male", "x"),
        ("a", "male", None),
        ("c", "brand", "x"),
        ("c", "male", "x"),
    ]
    encoded = encode_word_features(
        create_words_df(spark, *rows), max_categories=2
    ).orderBy("profile_id")
    assert [
        (row.features.toArray().tolist(), row.decoded_label)
        for row in encoded.collect()
    ] == [
        ([2, 0, 2], "male"),
        ([1, 2, 2], "male"),
        ([0, 0, 2], "brand"),
        ([0, 0, 2], "male"),
    ]
    encoding = WordEncoding.fit(create_words_df(spark, *rows), max_categories=2)
    assert encoding.sizes == {"word": 2, "sidebar_color": 1, "link_color": 0}


def test_distinguishes_words_with_equal_label_counts(spark):
    rows = [
        ("a", "male", "x"),
        ("a", "female", "y"),
        ("b", "female", "x"),
        ("b", "male", "z"),
    ]
    train = create_words_df(spark, *rows * 6)
    classifier = WordClassifier.fit(train, TREE_PARAMS)
    assert list(classifier.importances()) == ["word", "sidebar_color", "link_color"]
    assert classifier.predict(train).where("prediction = label").count() == 24


def test_each_word_has_distinct_category_at_max_vocabulary_size(spark):
    labels = random.Random(0).choices(LABELS, k=2999)
    train = create_words_df(
        spark, *[(f"w{n}", label, "x") for n, label in enumerate(labels)]
    )
    classifier = WordClassifier.fit(train, TREE_PARAMS)
    assert classifier.encoding.sizes["word"] == 2998
    assert classifier.predict(train).where("prediction = label").count() == 2999


@pytest.mark.parametrize(
    "learner", [TREE_PARAMS, FOREST_PARAMS, replace(TREE_PARAMS, sample_rows=49)]
)
def test_models_fit_labels_interleaved_across_vocabulary(spark, tmp_path, learner):
    train = create_words_df(
        spark, *[(f"w{n}", LABELS[n * n % 7 % 3], "x") for n in range(9)] * 6
    )
    WordClassifier.fit(train, learner, ["word", "sidebar_color"]).save(str(tmp_path))
    classifier = WordClassifier.load(spark, str(tmp_path))
    assert (
        classifier.predict(train).where("prediction = label").count() == train.count()
    )
    assert (
        classifier.predict(create_words_df(spark, ("unseen", None, None)))
        .first()
        .prediction
        in LABELS
    )
    rules = [row.rule for row in classifier.rules().collect()]
    assert any(rule.startswith("if word in {'w") for rule in rules)
    assert "predict female" in rules
    assert classifier.importances() == pytest.approx({"word": 1, "sidebar_color": 0})


def test_forest_is_independent_of_test_rows_row_order_and_parallelism(
    spark, small_dir, configured, monkeypatch
):
    def fit_rules(df, cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        configured({"spark.sql.shuffle.partitions": str(cores)})
        params = {"forest": replace(FOREST_PARAMS, max_depth=6)}
        return collect_sorted_rows(
            train_classifiers(split_by_profile(df), params)["forest"].rules()
        )

    words = social.profile_words(spark, small_dir)
    exploded_word_no = explode(expr("sequence(12 * word_no, 12 * word_no + 11)"))
    words = words.withColumn("word_no", exploded_word_no)
    train = train_test_split(words).where("split_name = 'train'")
    assert train.count() > 4000
    assert fit_rules(words, cores=2) == fit_rules(train.repartition(3, "word"), cores=4)


def test_fit_handles_single_label_and_empty_training_sets(spark):
    df = create_words_df(spark, ("w", "male", "x"))
    trained = WordClassifier.fit(df, FOREST_PARAMS)
    assert collect_sorted_rows(trained.predict(df), "prediction", "probability") == [
        ("male", 1.0)
    ]
    assert trained.rules().count() == FOREST_PARAMS.trees
    untrained = WordClassifier.fit(df.limit(0), TREE_PARAMS)
    assert collect_sorted_rows(untrained.predict(df), "prediction", "probability") == [
        (None, None)
    ]


@pytest.mark.parametrize(
    "query", [social.profile_tree_predictions, social.profile_forest_predictions]
)
def test_predictions_cover_all_words_and_generalize_to_unseen_profiles(
    spark, medium_dir, words, query
):
    rows = {row[:2]: row for row in query(spark, medium_dir).collect()}
    split_by_id = {
        row.profile_id: row.split_name
        for row in social.profile_train_test_split(spark, medium_dir).collect()
    }
    predictions_by_features = defaultdict(set)
    correct = defaultdict(list)
    for profile_id, word_no, word, label, *colours in words:
        row = rows.pop((profile_id, word_no))
        assert (row.word, row.label, row.split_name) == (
            word,
            label,
            split_by_id[profile_id],
        )
        predictions_by_features[word, *colours].add(row.prediction)
        correct[row.split_name].append(row.prediction == label)
        assert 1 / 3 <= row.asDict().get("probability", 1) <= 1
    assert not rows
    assert all(
        len(predictions) == 1 for predictions in predictions_by_features.values()
    )
    assert all(
        sum(correct[split]) > 0.6 * len(correct[split]) for split in ("train", "test")
    )


def test_rules_report_covers_decision_tree_and_every_forest_tree(spark, small_dir):
    trees = defaultdict(list)
    for node in social.tree_rules_report(spark, small_dir).collect():
        trees[node.model, node.tree_no, node.nodes].append(node)
    assert Counter(model for model, *_ in trees) == {"tree": 1, "forest": 20}
    for (*_, size), nodes in trees.items():
        assert sorted(node.node_no for node in nodes) == list(range(size))
        assert size == 2 * sum(node.rule.startswith("predict ") for node in nodes) - 1
    features_and_labels = {
        node.rule.split()[1] for nodes in trees.values() for node in nodes
    }
    assert features_and_labels == {"word", "sidebar_color", "link_color", *LABELS}


def test_feature_sets_share_split_and_meet_minimum_accuracy(spark, medium_dir, words):
    comparison = social.classifier_feature_comparison(spark, medium_dir)
    rows = {row.feature_set: row for row in comparison.collect()}
    assert set(rows) == {
        "words",
        "colours",
        "words_colours",
        "with_place",
        "description",
    }
    assert all(
        min(row.train_accuracy, row.test_accuracy) >= 0.45 for row in rows.values()
    )
    assert rows.pop("description").total_rows != len(words)
    ((total, train, test),) = {row[1:4] for row in rows.values()}
    assert total == train + test == len(words)


def test_word_and_colour_features_exceed_minimum_importance(spark, medium_dir):
    importances = dict(
        social.classifier_feature_importance(spark, medium_dir).collect()
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        min(importances[feature] for feature in ("word", "sidebar_color", "link_color"))
        > 0.05
    )


def test_majority_vote_breaks_ties_alphabetically_and_is_null_without_votes(spark):
    predictions = [(0, "male"), (0, "female"), (1, "male"), (1, "male"), (1, "brand")]
    votes = predict_by_majority_vote(
        spark.range(3).toDF("profile_id"),
        spark.createDataFrame(predictions, "profile_id long, prediction string"),
    )
    assert_rows(
        votes,
        [(0, 2, 0, 1, 1, "female"), (1, 3, 1, 0, 2, "male"), (2, 0, 0, 0, 0, None)],
    )


def test_low_confidence_profiles_meet_minimum_agreement_with_annotators(
    spark, medium_dir
):
    annotations = {
        row["profile_id"]: row["gender"]
        for row in brute_force.read_table_rows(medium_dir, "social_profiles")
        if row["gender_confidence"] != 1 or row["gender"] not in LABELS
    }
    rows = social.unlabelled_profile_scoring(spark, medium_dir).collect()
    assert sorted(row.profile_id for row in rows) == sorted(annotations)
    assert all(
        row.words == row.votes_brand + row.votes_female + row.votes_male for row in rows
    )
    pairs = [
        (r.prediction, annotations[r.profile_id])
        for r in rows
        if r.words and annotations[r.profile_id] in LABELS
    ]
    assert sum(predicted == annotated for predicted, annotated in pairs) >= 0.42 * len(
        pairs
    )


def test_depth_tuning_reuses_folds_and_selects_best_mean_accuracy(
    spark, medium_dir, words
):
    results = social.classifier_depth_tuning(spark, medium_dir).toPandas()
    means = results.groupby("max_depth").test_accuracy.mean()
    assert list(means.index) == [5, 10, 15, 20]
    assert set(results.train_rows + results.test_rows) == {len(words)}
    assert set(results.groupby("max_depth").test_rows.sum()) == {len(words)}
    assert set(results.groupby("fold").test_rows.nunique()) == {1}
    assert list(results[results.chosen].max_depth) == [means.idxmax()] * 3
    assert means.max() > 0.6


def test_word_level_split_leaks_profiles_and_inflates_test_accuracy(
    spark, medium_dir, words
):
    comparison = social.split_leakage_comparison(spark, medium_dir)
    by_profile, by_word = comparison.orderBy("split_unit").collect()
    for row in (by_profile, by_word):
        assert row.train_rows + row.test_rows == row.total_rows == len(words)
        assert 0.6 < row.train_rows / row.total_rows < 0.8
    assert by_profile.shared_profiles == 0
    assert by_word.shared_profiles > len({row[0] for row in words}) / 2
    assert by_word.test_accuracy > by_profile.test_accuracy > 0.5


def test_metrics_match_known_values(spark):
    predictions = spark.createDataFrame(
        zip("aaab", "aabb", strict=True), "label string, prediction string"
    )
    counts = metrics.confusion_counts(predictions)
    per_class = metrics.class_metrics(counts)
    assert_rows(
        metrics.confusion_matrix(counts, "abc"),
        [("a", 2, 1, 0, 3), ("b", 0, 1, 0, 1), ("c", 0, 0, 0, 0)],
    )
    assert_rows(
        per_class, [("a", 3, 2, 2, 1.0, 2 / 3, 0.8), ("b", 1, 2, 1, 0.5, 1.0, 2 / 3)]
    )
    assert_rows(
        metrics.weighted_metrics(per_class), [(4, 0.75, 75, 0.875, 0.75, 23 / 30)]
    )


def test_weighted_metrics_match_spark_ml(spark):
    id_col = col("id")
    df = spark.range(200).select(
        (id_col % 3).cast("double").alias("label"),
        (id_col * id_col % 7).cast("double").alias("prediction"),
    )
    actual = metrics.weighted_metrics(
        metrics.class_metrics(metrics.confusion_counts(df))
    ).first()
    metric_names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_f1": "f1",
    }
    for column, name in metric_names.items():
        assert actual[column] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        )
