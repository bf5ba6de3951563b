"""Jobs that import social profiles, train classifiers and label profiles with a saved model."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from swipebeat.models import experiments
from swipebeat.models.classifier import (
    FOREST_PARAMS,
    TreeParams,
    WordClassifier,
    materialize_words,
)
from swipebeat.models.experiments import FEATURE_SETS, FeatureSet
from swipebeat.operators import social
from swipebeat.operators.columns import select_and_rename
from swipebeat.operators.metrics import build_quality_report
from swipebeat.operators.validation import filter_accepted, filter_rejected
from swipebeat.session import run_concurrently
from swipebeat.sources.headed_csv import scan_csv_inferred
from swipebeat.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)

# Maps profile CSV header names to output column names. Other columns are ignored.
PROFILE_HEADER = {
    "_golden": "golden",
    "gender": "gender",
    "gender:confidence": "gender_confidence",
    "gender_gold": "gender_gold",
    "description": "description",
    "sidebar_color": "sidebar_color",
    "link_color": "link_color",
    "text": "tweet_text",
    "tweet_location": "tweet_location",
    "user_timezone": "user_timezone",
}
_EXPECTED_TYPES = dict.fromkeys(PROFILE_HEADER, "string") | {
    "_golden": "boolean",
    "gender:confidence": "double",
}


def import_profiles(table: SnapshotTable, path: str, multiline: bool = False) -> int:
    """Overwrite ``table`` with the valid CSV records at ``path`` and return the malformed count.

    If the input has no ``profile_id`` column, a surrogate key is generated from record positions.
    """
    records = scan_csv_inferred(table.spark, path, _EXPECTED_TYPES, multiline)
    if "profile_id" not in records.columns:
        records = records.withColumn("profile_id", monotonically_increasing_id())
    profiles = select_and_rename(
        filter_accepted(records), {"profile_id": "profile_id", **PROFILE_HEADER}
    )
    _, rejected_count = run_concurrently(
        table.spark, lambda: table.replace(profiles), filter_rejected(records).count
    )
    logger.info("dropped %d malformed records of %s", rejected_count, path)
    return rejected_count


def filter_confident_profiles(profiles: DataFrame) -> DataFrame:
    """Return the confidently labelled profiles and log their count."""
    confident = social.filter_confident_labels(profiles)
    logger.info("kept %d profiles with a confident label", confident.count())
    return confident


def evaluate_classifiers(
    spark: SparkSession,
    path: str,
    output: str,
    model_params: Mapping[str, TreeParams] = experiments.MODEL_PARAMS,
    chosen: FeatureSet = FeatureSet(),
    multiline: bool = True,
) -> DataFrame:
    """Train each model on the same split of the CSV at ``path`` and return evaluation metrics.

    Overwrites the ``profiles``, ``trees`` and ``quality`` tables under ``output``.
    """
    profiles, trees, quality = (
        SnapshotTable(spark, f"{output}/{name}")
        for name in ("profiles", "trees", "quality")
    )
    import_profiles(profiles, path, multiline)
    confident = filter_confident_profiles(profiles.read())
    words = social.explode_words(confident, chosen.text, chosen.features)
    split_words = experiments.split_by_profile(words)
    classifiers = experiments.train_classifiers(
        split_words, model_params, chosen.features
    )
    confusion_counts, _ = run_concurrently(
        spark,
        lambda: experiments.compute_confusion_counts(split_words, classifiers),
        lambda: trees.replace(experiments.build_tree_report(classifiers)),
    )
    quality.replace(
        build_quality_report(confusion_counts, ["model", "split_name"], social.LABELS)
    )
    return quality.read()


def compare_features(
    spark: SparkSession,
    path: str,
    output: str,
    feature_sets: Mapping[str, FeatureSet] = FEATURE_SETS,
) -> DataFrame:
    """Train a tree per feature set on a CSV input; overwrite and return the ``features`` table."""
    profiles = SnapshotTable(spark, f"{output}/profiles")
    import_profiles(profiles, path, multiline=True)
    table = SnapshotTable(spark, f"{output}/features")
    table.replace(experiments.compare_feature_sets(profiles.read(), feature_sets))
    return table.read()


def train_and_save(
    profiles: DataFrame, model_path: str, params: TreeParams = FOREST_PARAMS
) -> None:
    """Train on all confidently labelled profiles and save the model to a new directory."""
    WordClassifier.fit(
        materialize_words(social.explode_labelled_words(profiles)), params
    ).save(model_path)


def label_low_confidence_profiles(
    profiles: DataFrame, model_path: str, table: SnapshotTable
) -> None:
    """Overwrite ``table`` with a saved model's predictions for the low-confidence profiles."""
    classifier = WordClassifier.load(profiles.sparkSession, model_path)
    low_confidence = profiles.filter(~social.is_confident())
    table.replace(
        social.predict_by_majority_vote(
            low_confidence, classifier.predict(social.explode_words(low_confidence))
        )
    )
