"""Queries on social profiles: words, features, label quality and classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from swipebeat.jobs import social as social_jobs
from swipebeat.models import experiments
from swipebeat.models.classifier import (
    FOREST_PARAMS,
    TREE_PARAMS,
    TreeParams,
    WordClassifier,
)
from swipebeat.models.word_encoding import INDEX_COLUMNS, encode_word_features
from swipebeat.operators import metrics, social
from swipebeat.operators.categories import build_string_index
from swipebeat.scratch import create_scratch_dir
from swipebeat.sources.raw import read_raw_table
from swipebeat.sources.tables import SnapshotTable


def confident_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles labelled male, female or brand with full confidence."""
    return social_jobs.filter_confident_profiles(_load_profiles(spark, data_dir))


def profile_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the confident profiles' posts into one row per word, removing stop words."""
    return social.explode_labelled_words(_load_profiles(spark, data_dir))


def profile_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build string indexes for labels, words and colours, ordered by descending frequency."""
    return build_string_index(
        profile_words(spark, data_dir), ["label", *social.FEATURES]
    )


def profile_word_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each word row as a label index and three capped category indexes."""
    encoded = encode_word_features(profile_words(spark, data_dir))
    return encoded.select(
        "profile_id", "word_no", "label_ind", *INDEX_COLUMNS.values(), "decoded_label"
    )


def profile_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70/30 train/test split of the confident profiles."""
    split = social.train_test_split(
        social.filter_confident_labels(_load_profiles(spark, data_dir))
    )
    return split.select("profile_id", col("gender").alias("label"), "split_name")


def class_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most distinctive words for each label."""
    return social.top_distinctive_words(profile_words(spark, data_dir))


def label_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles for each pair of gold label and annotator label."""
    return metrics.confusion_counts(
        social.annotator_label_pairs(_load_profiles(spark, data_dir))
    )


def label_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of annotator labels against gold labels."""
    return metrics.confusion_matrix(
        label_confusion_counts(spark, data_dir), social.LABELS
    )


def label_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 of annotator labels against gold labels."""
    return metrics.class_metrics(label_confusion_counts(spark, data_dir))


def label_accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annotator accuracy and weighted metrics for all, confident and unsure profiles."""
    subsets = array(lit("all"), when(col("confident"), "confident").otherwise("unsure"))
    label_pairs = social.annotator_label_pairs(_load_profiles(spark, data_dir))
    counts = metrics.confusion_counts(
        label_pairs.withColumn("subset", explode(subsets)), ["subset"]
    )
    return metrics.weighted_metrics(
        metrics.class_metrics(counts, ["subset"]), ["subset"]
    )


def profile_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label for every training and test word row with a decision tree."""
    return _fit_and_predict(spark, data_dir, TREE_PARAMS).drop("probability")


def profile_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label and probability for every training and test word row with a random forest."""
    return _fit_and_predict(spark, data_dir, FOREST_PARAMS)


def tree_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each node's rule in the decision tree and random forest, with tree depth and size."""
    classifiers = experiments.train_classifiers(
        _load_split_words(spark, data_dir), experiments.MODEL_PARAMS
    )
    return experiments.build_tree_report(classifiers)


def classifier_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's feature importances for the word and each colour."""
    tree = experiments.train_classifiers(
        _load_split_words(spark, data_dir), {"tree": TREE_PARAMS}
    )["tree"]
    return spark.createDataFrame(
        tree.importances().items(), "feature string, importance double"
    )


def unlabelled_profile_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one label per low-confidence profile with a saved and reloaded random forest."""
    profiles = _load_profiles(spark, data_dir)
    root = create_scratch_dir(spark, "profile-labels")
    labels_table = SnapshotTable(spark, f"{root}/labels")
    social_jobs.train_and_save(profiles, f"{root}/model")
    social_jobs.label_low_confidence_profiles(profiles, f"{root}/model", labels_table)
    return labels_table.read()


def classifier_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the decision tree's depth with three-fold cross-validation grouped by profile."""
    return experiments.tune_depth(profile_words(spark, data_dir))


def split_leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much leakage inflates test accuracy when splitting by word row, not profile."""
    return experiments.compare_split_units(profile_words(spark, data_dir))


def classifier_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision trees trained on word, colour, location and description features."""
    return experiments.compare_feature_sets(_load_profiles(spark, data_dir))


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "social_profiles")


def _load_split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.split_by_profile(profile_words(spark, data_dir))


def _fit_and_predict(
    spark: SparkSession, data_dir: str, learner: TreeParams
) -> DataFrame:
    words = _load_split_words(spark, data_dir)
    classifier = WordClassifier.fit(
        words.filter(col("split_name") == social.TRAIN), learner
    )
    return classifier.predict(words).drop(*social.COLOUR_COLUMNS)
