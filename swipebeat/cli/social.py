"""Commands for the social profile classifier."""

from pyspark.sql import SparkSession

from swipebeat.jobs import social
from swipebeat.models.experiments import FEATURE_SETS, FeatureSet
from swipebeat.operators.social import FEATURES, POST_COLUMN
from swipebeat.sources.tables import SnapshotTable


def import_profiles(
    spark: SparkSession, source: str, store: str, multiline: bool = False
) -> None:
    """Overwrite the profiles table with the well-formed records from a CSV."""
    social.import_profiles(_get_profiles_table(spark, store), source, multiline)


def evaluate_classifiers(
    spark: SparkSession, source: str, output: str, feature_set: str = ",".join(FEATURES)
) -> None:
    """Train a decision tree and a random forest on a CSV and print their evaluation metrics."""
    metrics_df = social.evaluate_classifiers(
        spark, source, output, chosen=_parse_feature_set(feature_set)
    )
    metrics_df.orderBy("model", "split_name", "label").show()


def compare_features(
    spark: SparkSession, source: str, output: str, feature_sets: str | None = None
) -> None:
    """Train one decision tree per feature set on a CSV and print the accuracy of each."""
    selected_sets = {
        spec: _parse_feature_set(spec)
        for spec in (feature_sets or "").split("/")
        if spec
    }
    social.compare_features(spark, source, output, selected_sets or FEATURE_SETS).show(
        truncate=False
    )


def train_classifier(spark: SparkSession, store: str, model: str) -> None:
    """Train a random forest on all stored profiles with high-confidence labels and save it."""
    social.train_and_save(_get_profiles_table(spark, store).read(), model)


def label_profiles(spark: SparkSession, store: str, model: str) -> None:
    """Use a saved model to label the stored profiles that lack a high-confidence label."""
    labels_table = SnapshotTable(spark, f"{store}/labels")
    social.label_low_confidence_profiles(
        _get_profiles_table(spark, store).read(), model, labels_table
    )


def _parse_feature_set(spec: str) -> FeatureSet:
    text_column, _, features = spec.rpartition(":")
    return FeatureSet(tuple(features.split(",")), text_column or POST_COLUMN)


def _get_profiles_table(spark: SparkSession, store: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{store}/profiles")


COMMANDS = [
    import_profiles,
    evaluate_classifiers,
    compare_features,
    train_classifier,
    label_profiles,
]
