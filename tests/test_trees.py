"""Test the decision tree learner against exhaustive search and Spark ML on synthetic data."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import col

from swipebeat.models.branches import LEAF, VOTES_PER_TREE, TreeParams
from swipebeat.models.training import assemble_features, as_nominal
from swipebeat.models.trees import Trees

FEATURE_CARDINALITIES = (7, 5, 3)


def generate_noisy_samples(num_classes, num_samples=600):
    rng, samples = random.Random(num_classes), []
    for key in range(num_samples):
        features = [rng.randrange(cardinality) for cardinality in FEATURE_CARDINALITIES]
        true_label = (features[0] ** 2 + features[1] * features[2]) % num_classes
        samples.append(
            (
                features,
                true_label if rng.random() < 0.7 else rng.randrange(num_classes),
                key,
            )
        )
    return samples


def create_samples_df(spark, cases):
    return spark.createDataFrame(cases, "categories array<int>, label int, key long")


def collect_nodes(model):
    rows = model.nodes.drop("branch", "crowded").collect()
    return {(node.tree_no, node.place): node for node in rows}


def collect_votes(model, df):
    return {tuple(features): votes for features, votes in model.votes(df).collect()}


def impurity(cases):
    counts = Counter(label for _, label, _ in cases).values()
    return len(cases) - sum(count**2 for count in counts) / len(cases) if cases else 0


def split_samples(cases, feature, left_categories):
    return [
        [c for c in cases if (c[0][feature] in left_categories) == is_left]
        for is_left in (True, False)
    ]


def test_binary_classification_splits_match_exhaustive_search(spark):
    samples = generate_noisy_samples(2)
    nodes = collect_nodes(
        Trees.grow(create_samples_df(spark, samples), 2, TreeParams(max_depth=30))
    )

    def assert_optimal_splits(heap_index, cases):
        def compute_gain(feature, left_categories):
            return impurity(cases) - sum(
                map(impurity, split_samples(cases, feature, left_categories))
            )

        node = nodes.pop((0, heap_index))
        assert node.weights == [
            sum(label == n for _, label, _ in cases) for n in range(2)
        ]
        best_gain = max(
            compute_gain(feature, left_categories)
            for feature, cardinality in enumerate(FEATURE_CARDINALITIES)
            for subset_size in range(cardinality // 2 + 1)
            for left_categories in combinations(range(cardinality), subset_size)
        )
        assert node.gain == pytest.approx(best_gain, abs=1e-9)
        if node.feature != LEAF:
            assert compute_gain(node.feature, node.left) == pytest.approx(best_gain)
            left_samples, right_samples = split_samples(cases, node.feature, node.left)
            assert len(left_samples) <= len(right_samples)
            assert_optimal_splits(2 * heap_index + 1, left_samples)
            assert_optimal_splits(2 * heap_index + 2, right_samples)

    assert_optimal_splits(0, samples)
    assert not nodes


def test_binary_classification_predictions_match_spark_ml(spark):
    samples_df = create_samples_df(spark, generate_noisy_samples(2))
    actual_votes = collect_votes(
        Trees.grow(samples_df, 2, TreeParams(max_depth=3)), samples_df
    )
    wide_df = samples_df.withColumns({f"f{n}": col("categories")[n] for n in range(3)})
    nominal_cols = [
        as_nominal(f"f{n}", cardinality)
        for n, cardinality in enumerate(FEATURE_CARDINALITIES)
    ]
    features_df = assemble_features(
        wide_df.select("categories", "label", *nominal_cols), ["f0", "f1", "f2"]
    )
    classifier = DecisionTreeClassifier(maxDepth=3)
    for row in classifier.fit(features_df).transform(features_df).collect():
        votes = actual_votes[tuple(row.categories)]
        assert votes.index(max(votes)) == row.prediction


def test_trees_and_votes_are_independent_of_task_size(spark, configured):
    samples_df = create_samples_df(spark, generate_noisy_samples(3))
    params = TreeParams(max_depth=5, trees=3)
    baseline_model = Trees.grow(samples_df, 3, params)
    expected = collect_votes(baseline_model, samples_df)
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    small_task_model = Trees.grow(
        samples_df.repartition(3), 3, replace(params, task_cells=12)
    )
    assert small_task_model.crowded_levels > 2 > baseline_model.crowded_levels
    assert collect_nodes(small_task_model) == collect_nodes(baseline_model)
    assert collect_votes(small_task_model, samples_df) == expected

    shallow_model = Trees.grow(samples_df, 3, replace(params, max_depth=2))
    assert collect_nodes(small_task_model.cut(2)) == collect_nodes(shallow_model)
    assert collect_votes(small_task_model.cut(2), samples_df) == collect_votes(
        shallow_model, samples_df
    )


def test_votes_match_tree_traversal_including_unseen_categories(spark):
    samples = generate_noisy_samples(3)
    forest = Trees.grow(
        create_samples_df(spark, samples),
        3,
        TreeParams(max_depth=25, trees=4, min_leaf_rows=3),
    )
    nodes = {(node.tree_no, node.node_no): node for node in forest.numbered().collect()}
    assert min(sum(node.weights) for node in nodes.values()) >= 3
    root_weights = {tuple(nodes[tree_no, 0].weights) for tree_no in range(4)}
    assert len(root_weights) == 4
    assert all(abs(sum(weights) - len(samples)) < 100 for weights in root_weights)

    def predict_proba(tree_no, features):
        node = nodes[tree_no, 0]
        while node.feature != LEAF:
            node = nodes[
                tree_no, node.left_child + (features[node.feature] not in node.left)
            ]
        return [weight / sum(node.weights) for weight in node.weights]

    actual_votes = collect_votes(
        forest, create_samples_df(spark, [*samples, ([99, 99, 99], None, None)])
    )
    assert (99, 99, 99) in actual_votes
    for features, votes in actual_votes.items():
        expected = list(
            map(
                sum,
                zip(
                    *(predict_proba(tree_no, features) for tree_no in range(4)),
                    strict=True,
                ),
            )
        )
        assert [vote / VOTES_PER_TREE for vote in votes] == pytest.approx(expected)
    assert not collect_votes(forest, create_samples_df(spark, []))


def test_deep_tree_node_ids_are_contiguous(spark):
    samples = [
        ([int(n == feature) for feature in range(19)], int(n < 19), n)
        for n in range(40)
    ]
    nodes = (
        Trees.grow(create_samples_df(spark, samples), 2, TreeParams(max_depth=30))
        .numbered()
        .collect()
    )
    heap_indices = {node.node_no: node.place for node in nodes}
    assert {(node.depth, node.nodes) for node in nodes} == {(19, 39)}
    assert sorted(heap_indices) == list(range(39))
    assert all(
        heap_indices[n.left_child] == 2 * n.place + 1
        for n in nodes
        if n.feature != LEAF
    )


@pytest.mark.parametrize(
    "wrong", [{"max_depth": 31}, {"trees": 0}, {"min_leaf_rows": 0}]
)
def test_rejects_invalid_tree_params(wrong):
    with pytest.raises(ValueError):
        TreeParams(**{"max_depth": 5, **wrong})
