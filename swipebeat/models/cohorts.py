"""Cluster plays into listener cohorts, and listeners into segments.

Each artist-plays row represents ``plays`` identical points, so it is fitted once with that weight.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, ln, stddev_pop

from swipebeat.models.bisection import Bisection
from swipebeat.models.kmeans import Clusters, fit_kmeans
from swipebeat.models.training import assemble_features, repartition_deterministically
from swipebeat.operators.categories import (
    apply_large_index,
    get_dictionary_sizes,
    build_string_index,
)
from swipebeat.operators.columns import create_literal_df
from swipebeat.scratch import materialize, create_scratch_dir
from swipebeat.sources import files

INDEX_COLUMNS = {
    "userid": "userid_ind",
    "artistid": "artistid_ind",
    "play_date": "date_ind",
}
PLAY_FEATURES = tuple(INDEX_COLUMNS)
COORDINATE_COLUMNS = list(INDEX_COLUMNS.values())
CENTRE_COLUMNS = dict(
    zip(
        COORDINATE_COLUMNS, ["user_centre", "artist_centre", "date_centre"], strict=True
    )
)
DEFAULT_NUM_COHORTS = 8
SWEEP_K_VALUES = tuple(range(2, 17, 2))
SEED = 1

_INDEX_SCHEMA = "category string, category_index bigint"


@dataclass(frozen=True)
class PlayIndexes:
    """Frequency-ranked indexes of users, artists and dates, used as clustering coordinates.

    Each feature's dictionary is a separate table, so that Spark plans each join by its actual size.
    """

    dictionaries: dict[str, DataFrame]
    sizes: dict[str, int]

    @classmethod
    def fit(cls, plays: DataFrame) -> "PlayIndexes":
        """Index the values in ``plays`` by descending play count."""
        path = f"{create_scratch_dir(plays.sparkSession, 'indexes')}/dictionaries"
        dictionary = build_string_index(plays, PLAY_FEATURES, weight="plays")
        dictionary.write.partitionBy("feature").parquet(path)
        stored_df = plays.sparkSession.read.schema(dictionary.schema).parquet(path)
        sizes = dict.fromkeys(INDEX_COLUMNS, 0) | get_dictionary_sizes(stored_df)
        return cls.load(plays.sparkSession, path, sizes)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, sizes: dict[str, int]
    ) -> "PlayIndexes":
        """Load saved dictionaries of the given sizes."""
        partition_paths = {
            name: [f"{path}/feature={name}"] if size else []
            for name, size in sizes.items()
        }
        reader = spark.read.schema(_INDEX_SCHEMA)
        return cls(
            {name: reader.parquet(*partition_paths[name]) for name in sizes}, sizes
        )

    def save(self, path: str) -> None:
        """Write the dictionaries to a new directory."""
        for name, dictionary in self.dictionaries.items():
            dictionary.write.parquet(f"{path}/feature={name}")

    def index(self, plays: DataFrame) -> DataFrame:
        """Add the three index columns; unseen values get an index equal to the dictionary size."""
        for name, dictionary in self.dictionaries.items():
            plays = apply_large_index(
                plays, dictionary, self.sizes[name], name, INDEX_COLUMNS[name]
            )
        return plays

    def transform(self, plays: DataFrame) -> DataFrame:
        """Add the three index columns and assemble them into a ``features`` vector."""
        return assemble_features(self.index(plays), COORDINATE_COLUMNS)

    def is_known(self) -> Column:
        """Return whether an indexed row's user and artist were both seen during fitting."""
        known_user, known_artist = (
            col(INDEX_COLUMNS[name]) < self.sizes[name]
            for name in ("userid", "artistid")
        )
        return known_user & known_artist


@dataclass(frozen=True)
class CohortModel:
    """Play indexes and a bisecting k-means model over the indexed ``features``.

    ``clusters`` is None if the training set was empty.
    """

    indexes: PlayIndexes
    clusters: Bisection | None
    features: Sequence[str] = PLAY_FEATURES

    @classmethod
    def fit(cls, plays: DataFrame, **kwargs: Any) -> "CohortModel":
        """Call ``fit_assign`` and return only the model."""
        return cls.fit_assign(plays, **kwargs)[0]

    @classmethod
    def fit_assign(
        cls,
        plays: DataFrame,
        k: int = DEFAULT_NUM_COHORTS,
        seed: int = SEED,
        features: Sequence[str] = PLAY_FEATURES,
    ) -> tuple["CohortModel", DataFrame]:
        """Fit ``k`` cohorts to materialised artist plays and assign each row, indexing only once."""
        indexes = PlayIndexes.fit(plays)
        indexed_df = materialize(indexes.index(plays))
        clusters = None
        if indexes.sizes["userid"]:
            clusters = Bisection.fit(
                indexed_df, _get_index_columns(features), "plays", k, seed
            )
        model = cls(indexes, clusters, features)
        return model, model._assign_indexed(indexed_df)

    def assign(self, plays: DataFrame) -> DataFrame:
        """Add ``cohort``, and ``is_known`` for whether the user and artist were seen in training."""
        return self._assign_indexed(self.indexes.index(plays))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.indexes.save(f"{path}/dictionaries")
        centres = list(self.clusters.centres.items()) if self.clusters else []
        metadata = {
            "sizes": self.indexes.sizes,
            "features": self.features,
            "centres": centres,
        }
        files.create_json_atomically(
            SparkSession.active(), f"{path}/model.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CohortModel":
        """Load a saved model."""
        metadata = files.read_json(spark, f"{path}/model.json")
        indexes = PlayIndexes.load(spark, f"{path}/dictionaries", metadata["sizes"])
        clusters = None
        if indexes.sizes["userid"]:
            centres = metadata.get("centres") or _load_spark_ml_centres(
                spark, f"{path}/clusters"
            )
            clusters = Bisection(
                _get_index_columns(metadata["features"]), dict(centres)
            )
        return cls(indexes, clusters, metadata["features"])

    def _assign_indexed(self, indexed_df: DataFrame) -> DataFrame:
        cohort = self.clusters.cluster() if self.clusters else lit(None)
        return indexed_df.select(
            *indexed_df.drop(*COORDINATE_COLUMNS).columns,
            self.indexes.is_known().alias("is_known"),
            cohort.cast("int").alias("cohort"),
        )


def kmeans_sweep(
    plays: DataFrame,
    ks: Sequence[int] = SWEEP_K_VALUES,
    seed: int = SEED,
    features: Sequence[str] = PLAY_FEATURES,
) -> DataFrame:
    """Run k-means for each k and return the centres, their ``points`` counts and the ``wssse``.

    All fits share one deterministically ordered copy of the points, and every scan of it.
    """
    spark = plays.sparkSession
    feature_cols = _get_index_columns(features)
    centre_cols = [CENTRE_COLUMNS[column] for column in feature_cols]
    indexes = PlayIndexes.fit(plays)
    if not indexes.sizes["userid"]:
        double_fields = ", ".join(f"{name} double" for name in (*centre_cols, "wssse"))
        return spark.createDataFrame(
            [], f"k int, cluster_no int, points bigint, {double_fields}"
        )
    points = materialize(indexes.index(plays).select(*COORDINATE_COLUMNS, "plays"))
    models = fit_kmeans(
        repartition_deterministically(points, COORDINATE_COLUMNS),
        feature_cols,
        "plays",
        ks,
        seed,
    )
    return cluster_centres(spark, models, centre_cols)


def cluster_centres(
    spark: SparkSession, models: Mapping[int, Clusters], centre_cols: Sequence[str]
) -> DataFrame:
    """Return the non-empty clusters by ``k`` and ``cluster_no``, with centres in ``centre_cols``."""
    rows = [
        (
            k,
            cluster_no,
            int(model.weights[cluster_no]),
            *centre.tolist(),
            float(model.errors.sum()),
        )
        for k, model in models.items()
        for cluster_no, centre in enumerate(model.centres)
        if model.rows[cluster_no]
    ]
    centres = create_literal_df(
        spark, ["k", "cluster_no", "points", *centre_cols, "wssse"], rows
    )
    return centres.withColumn("points", col("points").cast("bigint"))


def assign_listener_segments(
    habits: DataFrame, k: int = DEFAULT_NUM_COHORTS, seed: int = SEED
) -> DataFrame:
    """Add a ``segment`` for each user by clustering their standardised log listening metrics.

    The features are scaled but not centred; centring would not change any distances. Spark splits a
    cluster by perturbing its centre in proportion to its norm, so it cannot split one at the origin.
    """
    metric_cols = ["plays", "artists", "active_days"]
    habits = materialize(habits)
    stddevs = habits.agg(*(stddev_pop(ln(name)) for name in metric_cols)).first()
    if stddevs[0] is None:
        return habits.withColumn("segment", lit(None).cast("int"))
    scaled_cols = {
        f"scaled_{name}": ln(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(metric_cols, stddevs, strict=True)
    }
    points = (
        habits.groupBy(metric_cols)
        .agg(count("*").alias("users"))
        .withColumns(scaled_cols)
    )
    ordered_df = repartition_deterministically(materialize(points), list(scaled_cols))
    model = _fit_bisecting_kmeans(ordered_df, list(scaled_cols), "users", k, seed)
    segments = model.transform(
        assemble_features(habits.withColumns(scaled_cols), list(scaled_cols))
    )
    return segments.select(*habits.columns, col("prediction").alias("segment"))


def _get_index_columns(features: Sequence[str]) -> list[str]:
    if not features or not set(features) <= set(INDEX_COLUMNS):
        raise ValueError(f"choose features among {', '.join(INDEX_COLUMNS)}")
    return [INDEX_COLUMNS[name] for name in features]


def _load_spark_ml_centres(spark: SparkSession, path: str) -> dict[int, list[float]]:
    """Load the cluster tree of a legacy model saved in Spark ML's format."""
    nodes = {
        row["index"]: row for row in spark.read.parquet(f"{path}/data/data").collect()
    }
    (root,) = nodes.keys() - {child for row in nodes.values() for child in row.children}
    queue = [(1, nodes[root])]
    for node, row in queue:
        queue += [
            (2 * node + side, nodes[child]) for side, child in enumerate(row.children)
        ]
    return {node: row.center.toArray().tolist() for node, row in queue}


def _fit_bisecting_kmeans(
    ordered_df: DataFrame, feature_cols: list[str], weight_col: str, k: int, seed: int
) -> BisectingKMeansModel:
    return BisectingKMeans(k=k, seed=seed, weightCol=weight_col).fit(
        assemble_features(ordered_df, feature_cols)
    )
