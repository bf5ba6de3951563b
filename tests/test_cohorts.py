"""Tests for clustering. They assert invariants rather than specific cluster IDs or boundaries."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.errors import AnalysisException, PythonException
from pyspark.ml.clustering import BisectingKMeans, KMeans

from swipebeat.models.cohorts import (
    CENTRE_COLUMNS,
    COORDINATE_COLUMNS,
    CohortModel,
    PlayIndexes,
    kmeans_sweep,
    assign_listener_segments,
)
from swipebeat.models.kmeans import fit_kmeans
from swipebeat.models.training import assemble_features, repartition_deterministically
from swipebeat.operators.listening import ARTIST_PLAY_KEY
from swipebeat.plans import campaigns, campaigns_sql
from swipebeat.scratch import materialize
from swipebeat.sources import raw
from swipebeat.sources.delimited import scan_csv_positional
from swipebeat.streaming.listening import CohortAssignment
from tests.comparing import assert_rows, physical_plan, collect_sorted_rows, run_sql
from tests.feeding import deliver_lines, run_with_restarts

PLAYS_SCHEMA = "userid string, artistid string, play_date date, plays bigint"
PLAY_DATE = date(2023, 12, 1)


def unexplained_variance_ratio(points, weights, clusters):
    """Return the weighted within-cluster sum of squares divided by the total sum of squares."""
    points, weights, clusters = (
        np.array(points, float),
        np.array(weights),
        np.array(clusters),
    )

    def sum_of_squares(mask):
        mean = np.average(points[mask], axis=0, weights=weights[mask])
        return ((points[mask] - mean) ** 2).sum(axis=1) @ weights[mask]

    return sum(
        sum_of_squares(clusters == cluster) for cluster in set(clusters)
    ) / sum_of_squares(weights > 0)


@pytest.fixture(scope="module")
def random_plays(spark):
    df = spark.range(8000, numPartitions=2).selectExpr(
        "string(int(pow(rand(1), 2) * 300)) userid",
        "string(int(pow(rand(2), 2) * 150)) artistid",
        "date_from_unix_date(int(rand(3) * 30)) play_date",
    )
    return materialize(
        df.groupBy(ARTIST_PLAY_KEY).count().withColumnRenamed("count", "plays")
    )


def test_cohorts_match_spark_ml_without_vector_udfs(spark, random_plays, tmp_path):
    model, assigned_df = CohortModel.fit_assign(random_plays, k=6)
    points_df = repartition_deterministically(
        materialize(model.indexes.transform(random_plays)), COORDINATE_COLUMNS
    )
    reference_model = BisectingKMeans(k=6, seed=1, weightCol="plays").fit(points_df)
    expected = collect_sorted_rows(
        reference_model.transform(points_df), *ARTIST_PLAY_KEY, "prediction"
    )
    assert collect_sorted_rows(assigned_df, *ARTIST_PLAY_KEY, "cohort") == expected
    assert "UDF" not in physical_plan(assigned_df)

    model.indexes.save(str(tmp_path / "dictionaries"))
    reference_model.save(str(tmp_path / "clusters"))
    metadata = {"sizes": model.indexes.sizes, "features": model.features}
    (tmp_path / "model.json").write_text(json.dumps(metadata))
    reassigned_df = CohortModel.load(spark, str(tmp_path)).assign(random_plays)
    assert collect_sorted_rows(reassigned_df, *ARTIST_PLAY_KEY, "cohort") == expected


def test_cohorts_keep_all_rows_and_explain_most_variance(spark, medium_dir):
    features = run_sql(medium_dir, campaigns_sql.LISTENING_FEATURES).fetchall()
    assigned_rows = campaigns.listener_cohorts(spark, medium_dir).collect()
    cohorts = {row[:4]: row.cohort for row in assigned_rows}
    assert len(assigned_rows) == len(features)
    assert set(cohorts.values()) == set(range(8))
    points, weights, clusters = zip(
        *((row[4:], row[3], cohorts[row[:4]]) for row in features), strict=True
    )
    assert unexplained_variance_ratio(points, weights, clusters) < 0.35


def test_streaming_cohorts_cover_all_plays_and_explain_training_variance(
    spark, small_dir
):
    plays = run_sql(
        small_dir, f"WITH {campaigns_sql.ARTIST_PLAYS} FROM artist_plays"
    ).fetchall()
    train_rows = [row for row in plays if row[2] < campaigns.COHORTS_FITTED_BEFORE]
    users, artists = ({row[i] for row in train_rows} for i in (0, 1))
    assigned_df = campaigns.stream_cohort_assignment(spark, small_dir).where(
        "cohort BETWEEN 0 AND 7"
    )
    assert_rows(
        assigned_df.drop("cohort"),
        [(*r, r[0] in users and r[1] in artists) for r in plays],
    )
    train_df = materialize(
        assigned_df.where(assigned_df.play_date < campaigns.COHORTS_FITTED_BEFORE)
    )
    indexed_df = PlayIndexes.fit(train_df).index(train_df)
    rows = np.array(
        collect_sorted_rows(indexed_df, *COORDINATE_COLUMNS, "plays", "cohort")
    )
    assert unexplained_variance_ratio(rows[:, :3], rows[:, 3], rows[:, 4]) < 0.35


def test_cohorts_are_independent_of_parallelism(
    spark, medium_dir, configured, monkeypatch
):
    def fit_centroids(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        configured({"spark.sql.shuffle.partitions": str(cores)})
        plays_df = materialize(
            campaigns.ListeningInputs(spark, medium_dir).plays().repartition(cores)
        )
        return np.array(CohortModel.fit(plays_df, k=3).clusters.clusterCenters())

    assert np.array_equal(fit_centroids(2), fit_centroids(4))


def test_cohorts_use_only_selected_features(spark):
    plays_df = spark.createDataFrame(
        [(f"u{n}", f"a{n % 2}", PLAY_DATE, 1) for n in range(20)], PLAYS_SCHEMA
    )
    _, assigned_df = CohortModel.fit_assign(plays_df, k=2, features=["artistid"])
    assert len(set(collect_sorted_rows(assigned_df, "artistid", "cohort"))) == 2
    assert (
        collect_sorted_rows(kmeans_sweep(plays_df, [2], features=["artistid"]), "wssse")
        == [(0.0,)] * 2
    )


def test_sweep_reports_correct_wssse_for_nearly_converged_centroids(spark, medium_dir):
    features = np.array(
        [
            row[3:]
            for row in run_sql(medium_dir, campaigns_sql.LISTENING_FEATURES).fetchall()
        ]
    )
    weights, points = features[:, 0], features[:, 1:]
    plays_df = materialize(campaigns.ListeningInputs(spark, medium_dir).plays())
    sweep_pdf = kmeans_sweep(plays_df).toPandas()
    total_ss = ((points - np.average(points, axis=0, weights=weights)) ** 2).sum(
        axis=1
    ) @ weights
    for _, fit in sweep_pdf.groupby("k"):
        distances = (
            (points[:, None] - fit[list(CENTRE_COLUMNS.values())].to_numpy()) ** 2
        ).sum(axis=2)
        nearest = distances.argmin(axis=1)
        wssse = distances.min(axis=1) @ weights
        assert list(fit.points) == list(np.bincount(nearest, weights))
        assert list(fit.wssse.unique()) == pytest.approx([wssse])
        assert (
            unexplained_variance_ratio(points, weights, nearest) * total_ss
            > 0.95 * wssse
        )
    wssse_by_k = sweep_pdf.groupby("k").wssse.first()
    assert list(wssse_by_k.index) == list(range(2, 17, 2))
    assert wssse_by_k[16] < wssse_by_k[2]


def test_sweep_shares_spark_jobs_across_k_values(spark, random_plays):
    sc = spark.sparkContext

    def count_jobs(ks):
        sc.setLocalProperty("spark.jobGroup.id", f"sweep of {ks}")
        try:
            kmeans_sweep(random_plays, ks).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"sweep of {ks}"))

    assert count_jobs([10, 12, 14, 16]) < 1.5 * count_jobs([16])


@pytest.mark.parametrize(("rows", "axes", "seed"), [(6000, "xyz", 1), (40, "z", -7)])
def test_fit_kmeans_matches_spark_ml(spark, configured, rows, axes, seed):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    points_df = spark.range(rows, numPartitions=2).selectExpr(
        "id",
        "int(pow(rand(1), 2) * 300) x",
        "int(rand(2) * 90) y",
        "id % 9 z",
        "id % 4 weight",
    )
    ordered_df = repartition_deterministically(materialize(points_df), [*axes, "id"])
    vectors_df = assemble_features(ordered_df, list(axes))
    for k, fit in fit_kmeans(
        ordered_df, list(axes), "weight", [2, 5, 16], seed
    ).items():
        reference_model = KMeans(k=k, seed=seed, weightCol="weight", solver="row").fit(
            vectors_df
        )
        assert np.array_equal(fit.centres, reference_model.clusterCenters())
        weights_df = (
            reference_model.transform(vectors_df).groupBy("prediction").sum("weight")
        )
        assert_rows(weights_df, list(enumerate(fit.weights.astype(int).tolist())))


@pytest.mark.parametrize("weight", [None, -1])
def test_fit_kmeans_rejects_null_or_negative_weight(spark, weight):
    points_df = spark.createDataFrame([(0, 1), (1, weight)], "x int, weight int")
    with pytest.raises(PythonException, match="weights of 0 or more"):
        fit_kmeans(
            repartition_deterministically(points_df, ["x"]), ["x"], "weight", [2], 1
        )


def test_single_point_produces_one_cluster(spark):
    plays_df = spark.createDataFrame([("u", "a", PLAY_DATE, 3)], PLAYS_SCHEMA)
    listener_stats_df = spark.createDataFrame(
        [("u", 3, 1, 1)], "userid string, plays long, artists long, active_days int"
    )
    assert collect_sorted_rows(
        kmeans_sweep(plays_df, ks=[2]), "k", "points", "wssse"
    ) == [(2, 3, 0.0)]
    assert collect_sorted_rows(
        CohortModel.fit(plays_df).assign(plays_df), "cohort"
    ) == [(0,)]
    assert collect_sorted_rows(
        assign_listener_segments(listener_stats_df), "segment"
    ) == [(0,)]


@pytest.mark.parametrize("data_dir", ["small_dir", "medium_dir"], indirect=True)
def test_segments_depend_only_on_listener_stats_and_explain_most_variance(
    spark, data_dir
):
    listener_stats = run_sql(
        data_dir,
        f"""WITH {campaigns_sql.ARTIST_PLAYS}
            SELECT userid, sum(plays), count(DISTINCT artistid), count(DISTINCT play_date)
            FROM artist_plays GROUP BY userid""",
    )
    segments_df = campaigns.listener_segments_scaled(spark, data_dir)
    assert_rows(segments_df.drop("segment"), listener_stats.fetchall())
    rows = segments_df.drop("userid").collect()
    assert len(set(rows)) == len({row[:3] for row in rows})
    log_features = np.log([row[:3] for row in rows])
    scaled = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert (
        unexplained_variance_ratio(
            scaled, [1] * len(rows), [row.segment for row in rows]
        )
        < 0.2
    )


def test_streaming_assignment_with_saved_model_matches_fitted_model(spark, tmp_path):
    train_df = spark.createDataFrame(
        [(f"u{n}", "a", PLAY_DATE, 9 - n) for n in range(8)], PLAYS_SCHEMA
    )
    model = CohortModel.fit(train_df, k=2)
    model.save(str(tmp_path / "model"))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(str(tmp_path / "model"))

    songs_df = spark.createDataFrame([("s", "a"), ("t", "b")], raw.SONG_ARTIST_FIELDS)
    job = run_with_restarts(
        lambda: CohortAssignment(
            str(tmp_path / "model"), songs_df, str(tmp_path / "out")
        ),
        [
            "u0,0,s,20231201",
            "new,0,s,20231201",
            "u0,0,s,20231201",
            "u7,0,t,20231202",
            "u7,0,s,20231202",
        ],
        lambda lines: scan_csv_positional(
            spark.readStream, deliver_lines(tmp_path / "in", lines), raw.ACTIVITY_FIELDS
        ),
    )
    plays_df = job.result().select(*ARTIST_PLAY_KEY, "plays")
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        model.assign(plays_df)
    )
    assert_rows(
        model.indexes.index(job.result()).select(
            "plays", "is_known", *COORDINATE_COLUMNS
        ),
        [
            (2, True, 0, 0, 0),
            (1, False, 8, 0, 0),
            (1, False, 7, 1, 1),
            (1, True, 7, 0, 1),
        ],
    )


def test_single_batch_result_is_not_reaggregated(spark, tmp_path):
    CohortModel.fit(
        spark.createDataFrame([("u", "a", PLAY_DATE, 1)], PLAYS_SCHEMA)
    ).save(f"{tmp_path}/model")
    songs_df = spark.createDataFrame([("s", "a")], raw.SONG_ARTIST_FIELDS)
    job = CohortAssignment(f"{tmp_path}/model", songs_df, f"{tmp_path}/out")
    input_dir = deliver_lines(tmp_path / "in", ["u,0,s,20231201"] * 2)
    job.run(scan_csv_positional(spark.readStream, input_dir, raw.ACTIVITY_FIELDS))
    assert_rows(job.result(), [("u", "a", PLAY_DATE, 2, True, 0)])
    assert "Exchange" not in physical_plan(job.result())
