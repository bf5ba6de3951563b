"""A random forest fraud classifier that uses the inputs of the three rules as features."""

from datetime import UTC, datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from swipebeat.functions.numbers import finite_or_null
from swipebeat.functions.rules import FRAUD
from swipebeat.models.training import (
    assemble_features,
    fit_trees,
    repartition_deterministically,
    as_nominal,
)
from swipebeat.operators.history import HISTORY_KEY
from swipebeat.scratch import materialize

TRAIN_BEFORE = datetime(2023, 10, 1, tzinfo=UTC)

# Lower than any real value, so a single split isolates the rows where a feature is missing.
_MISSING_SENTINEL = -1e18


def score_holdout_cases(
    cases: DataFrame,
    train_before: datetime = TRAIN_BEFORE,
    num_trees: int = 20,
    max_depth: int = 7,
    seed: int = 0,
) -> DataFrame:
    """Train on the cases before ``train_before`` and return a ``fraud_probability`` for the rest.

    ``cases`` is the output of ``build_labelled_cases``. The probability is null if the training
    set is empty.
    """
    features = {
        "amount": col("amount"),
        "share_of_limit": try_divide("amount", "prior_ucl"),
        "score": col("score").cast("double"),
        "km_per_second": col("km_per_second"),
    }
    imputed = [
        coalesce(finite_or_null(value), lit(_MISSING_SENTINEL)).alias(name)
        for name, value in features.items()
    ]
    features_df = materialize(cases.select(*HISTORY_KEY, "status", *imputed))
    is_train = col("transaction_dt") < int(train_before.timestamp())
    train_df = features_df.filter(is_train)
    holdout_df = features_df.filter(~is_train)

    probability = lit(None).cast("double")
    if not train_df.isEmpty():
        assembled_df = assemble_features(
            repartition_deterministically(train_df, HISTORY_KEY), list(features)
        )
        assembled_df = assembled_df.withColumn("label", col("status") == FRAUD)
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, maxBins=64, seed=seed
        )
        model = fit_trees(
            forest, assembled_df.select(as_nominal("label", 2), "features")
        )
        holdout_df = model.transform(assemble_features(holdout_df, list(features)))
        probability = vector_to_array("probability")[1]
    return holdout_df.select(
        *HISTORY_KEY, "status", probability.alias("fraud_probability")
    )
