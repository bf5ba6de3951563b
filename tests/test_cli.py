"""End-to-end tests of the CLI commands, run in typical workflow order. All input is synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.streaming import DataStreamReader

from swipebeat.cli.main import build_parser, main
from swipebeat.jobs.card_store import CardStore
from swipebeat.jobs.charts import DailyCharts
from swipebeat.jobs.social import PROFILE_HEADER
from swipebeat.operators.bursts import CARD_DAY_KEY
from swipebeat.sources.raw import SCHEMAS
from swipebeat.sources.tables import BatchPartitionedTable, KeyedTable, SnapshotTable
from tests.comparing import assert_rows, collect_sorted_rows
from tests.feeding import deliver_lines, deliver_messages


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, table_cls=SnapshotTable: table_cls(
        spark, str(tmp_path / name)
    ).read()


@pytest.fixture
def card_inputs(spark, tmp_path, database_url):
    now = datetime(2024, 1, 1, tzinfo=UTC)
    sources = {
        "card_member": ("1", "m", now, None, None, None),
        "member_score": ("m", 300),
    }
    for name, row in sources.items():
        spark.createDataFrame([row], SCHEMAS[name]).write.jdbc(database_url, name)
    config = {name: {"url": database_url, "table": name} for name in sources}
    (tmp_path / "db.json").write_text(json.dumps(config))
    deliver_lines(
        tmp_path / "history",
        [f"1,m,{n}0,A,t,0{n}-01-2023 00:00:00,GENUINE" for n in (1, 3)],
    )
    deliver_lines(tmp_path / "postcodes", ["A,0,0,Here,S,t", "B,0,1,There,S,t"])
    fields = {"card_id": 1, "member_id": "m", "postcode": "B", "pos_id": "t"}
    payloads = [
        json.dumps(
            fields | {"amount": amount, "transaction_dt": f"01-01-2024 00:00:{amount}"}
        )
        for amount in (20, 20, 45)
    ]
    messages = [
        {"msg_offset": n, "received_at": now, "payload": p}
        for n, p in enumerate([*payloads, "?"])
    ]
    deliver_messages(tmp_path / "feed", messages)


def test_card_commands(spark, tmp_path, run, table, card_inputs, capsys):
    store = CardStore(spark, str(tmp_path / "store"))
    run("load-history --source @history --store @store")
    run("load-postcodes --source @postcodes --store @store")
    run("import-members --database @db.json --store @store")
    run("import-scores --database @db.json --store @store")
    run("build-profiles --store @store --sigmas 2")
    assert collect_sorted_rows(store.profiles.read(), "ucl", "score", "postcode") == [
        (40.0, 300, "A")
    ]

    run(
        "backfill --messages @feed --store @store --output @back --min-score 301 --export @json"
    )
    assert (
        collect_sorted_rows(spark.read.json(str(tmp_path / "json")), "status")
        == [("FRAUD",)] * 3
    )
    run("replay --messages @feed --store @store --output @replay")
    replayed_df = spark.read.parquet(str(tmp_path / "replay/verdicts"))
    assert collect_sorted_rows(replayed_df, "ucl") == [(50.0,)] * 3
    run("enrich-messages --feed @feed --store @store --output @enriched")
    assert (
        collect_sorted_rows(
            table("enriched/rows", BatchPartitionedTable), "lon", "profile_lon"
        )
        == [(1.0, 0.0)] * 3
    )
    run("roll-limits --feed @feed --store @store --output @limits")
    checks_df = table("limits/checks", BatchPartitionedTable)
    assert collect_sorted_rows(checks_df, "over_limit") == [(False,), (False,), (True,)]

    run("score-live --feed @feed --store @store --output @live --echo-rows 5")
    assert '"amount":45.0' in capsys.readouterr().out
    assert collect_sorted_rows(
        table("live/verdicts", BatchPartitionedTable), "reasons"
    ) == [("",), ("",), ("over_ucl",)]
    run("refresh-profiles --database @db.json --store @store --transactions 2")
    assert collect_sorted_rows(store.profiles.read(), "ucl", "postcode") == [
        (40.0, "B")
    ]
    run(
        "refresh-profiles --database @db.json --store @store --transactions 2 --incremental"
    )
    assert collect_sorted_rows(store.profiles.read(), "ucl", "rebuilt_period") == [
        (40.0, None)
    ]
    run("publish-lookups --store @store")
    assert (
        store.recent.read().count(),
        store.details.read().first().moving_average,
    ) == (3, 20.0)
    run("update-locations --messages @feed --store @store")
    assert store.profiles.read().first().transaction_dt % 60 == 45
    run("list-obsolete --store @store")
    assert (
        f"{tmp_path}/store/profiles/table_version=1" in capsys.readouterr().out.split()
    )


def test_feed_commands(run, table, card_inputs):
    run("validate-messages --messages @feed --output @checked")
    assert collect_sorted_rows(
        table("checked/quarantine"), "payload", "reject_reason"
    ) == [("?", "bad_json")]
    run("count-messages --feed @feed --output @counts")
    counts_df = table(
        "counts/totals", lambda *args: KeyedTable(*args, ["interval_start"])
    )
    assert collect_sorted_rows(counts_df, "messages", "rejected") == [(4, 1)]
    run("filter-redeliveries --feed @feed --output @first")
    assert collect_sorted_rows(
        table("first/rows", BatchPartitionedTable), "msg_offset"
    ) == [(0,), (2,)]
    run("watch-bursts --feed @feed --output @bursts --gap-seconds 10 --min-messages 2")
    bursts_df = table("bursts/bursts", lambda *args: KeyedTable(*args, CARD_DAY_KEY))
    assert collect_sorted_rows(
        bursts_df.selectExpr("inline(runs)"), "messages", "total_amount"
    ) == [(2, 40.0)]


def test_kafka_options_are_passed_to_stream_reader(run, monkeypatch):
    # The brokers and credentials are dummy values.
    def raise_with_options(_reader, **options):
        raise ConnectionError(options)

    monkeypatch.setenv("TOPIC_LOGIN", "not a real login;&=")
    monkeypatch.setattr(DataStreamReader, "options", raise_with_options)
    options = "kafka.group.id=scoring&kafka.sasl.jaas.config=${TOPIC_LOGIN}&maxOffsetsPerTrigger=9"
    with pytest.raises(ConnectionError) as exc_info:
        run(
            f"count-messages --feed kafka://a.example:1,b.example:2/cards?{options} --output @out"
        )
    assert exc_info.value.args[0] == {
        "kafka.bootstrap.servers": "a.example:1,b.example:2",
        "subscribe": "cards",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
        "kafka.group.id": "scoring",
        "kafka.sasl.jaas.config": "not a real login;&=",
    }


def test_chart_commands(spark, tmp_path, run, table):
    play_counts = {"up": [1, 2, 6], "down": [6, 2, 1]}
    lines = [
        f"{song},u,0,{7 * n},2023-12-24"
        for song in play_counts
        for n in range(3)
        for _ in range(play_counts[song][n])
    ]
    deliver_lines(tmp_path / "log", [*lines, "broken"])
    run(
        "chart --source @log --output @chart --first-date 2023-12-25 --last-date 2023-12-26"
    )
    assert [f.read_text() for f in (tmp_path / "chart").glob("part-*")] == [
        "25\tup\n25\tdown\n"
    ]
    run("ingest-plays --source @log --store @plays")
    run("daily-chart --store @plays --chart-date 2023-12-25 --length 1")
    assert collect_sorted_rows(
        DailyCharts(spark, str(tmp_path / "plays")).charts.read(), "songid"
    ) == [("up",)]
    run("find-sessions --source @log --output @sessions --gap-seconds 60")
    assert collect_sorted_rows(table("sessions/sessions"), "plays", "songs") == [
        (18, 2)
    ]
    run("watch-leaders --source @log --output @leaders")
    assert_rows(
        table("leaders/leaders").filter("plays = 6").select("daypart", "songid"),
        [(0, "down"), (50, "up")],
    )


def test_campaign_commands(tmp_path, run, table):
    deliver_lines(tmp_path / "activity", [f"u{n},0,s,20231201" for n in range(4)])
    deliver_lines(tmp_path / "songs", ["s,a"])
    deliver_lines(tmp_path / "clicks", ["n,u1,20231202"])
    deliver_lines(tmp_path / "promoted", ["n,a"])
    listening_args = "--activity @activity --song-artists @songs"
    notification_args = "--clicks @clicks --notification-artists @promoted"
    run(f"load-artist-plays {listening_args} --output @plays")
    assert (
        collect_sorted_rows(table("plays/artist_plays"), "date_epoch")
        == [("1701388800",)] * 4
    )
    run(f"sweep-cohorts {listening_args} --output @sweep")
    assert table("sweep/sweep").select("k").distinct().count() == 8
    run(f"campaign {listening_args} {notification_args} --output @campaign --k 2")
    (report_file,) = (tmp_path / "campaign/top_notifications").glob("part-*")
    assert report_file.read_text() == "notificationid,ctr\nn,0.25\n"
    run(f"watch-clicks {listening_args} {notification_args} --output @ctr")
    assert collect_sorted_rows(table("ctr/report"), "ctr") == [(0.25,)]
    run(f"recommend {listening_args} --output @picks --cut-off 2023-12-02 --length 3")
    assert table("picks/recommendations").isEmpty()
    run(f"fit-cohorts {listening_args} --model @model --k 2")
    run(f"assign-cohorts {listening_args} --model @model --output @cohorts")
    assert collect_sorted_rows(
        table("cohorts/assignments", BatchPartitionedTable), "cohort"
    ) == [(0,), (0,), (1,), (1,)]


def test_classifier_commands(tmp_path, run, table, caplog):
    posts = {"brand": '"sale,\ntoday"', "female": "garden", "male": "chess"}
    records = [
        f"FALSE,{label},1,,,000000,0,{post},," for label, post in posts.items()
    ] * 12
    low_confidence = "FALSE,unknown,0.3,,,000000,0,the chess club of chess,,"
    malformed = "FALSE,male,sure"
    deliver_lines(
        tmp_path / "upload",
        [",".join(PROFILE_HEADER), *records, low_confidence, malformed],
    )

    run("evaluate-classifiers --source @upload --output @report")
    assert "dropped 1 malformed" in caplog.text
    assert "kept 36 profiles" in caplog.text
    metrics_df = table("report/quality")
    assert collect_sorted_rows(metrics_df.groupBy("model").sum("support")) == [
        ("forest", 48),
        ("tree", 48),
    ]
    assert set(collect_sorted_rows(metrics_df, "f1", "accuracy")) == {(1.0, 1.0)}
    assert table("report/trees").filter("node_no = 0").count() == 21
    run(
        "compare-features --source @upload --output @report --feature-sets word/link_color"
    )
    accuracies = dict(
        collect_sorted_rows(table("report/features"), "feature_set", "train_accuracy")
    )
    assert accuracies["link_color"] < accuracies["word"] == 1

    run("import-profiles --source @upload --store @social --multiline")
    run("train-classifier --store @social --model @model")
    run("label-profiles --store @social --model @model")
    assert collect_sorted_rows(table("social/labels"), "words", "prediction") == [
        (3, "male")
    ]


def test_named_query_commands(spark, tmp_path, run, small_dir, capsys):
    run("list-queries")
    assert "card_profile_build" in capsys.readouterr().out
    run(f"query --name label_confusion_matrix --data {small_dir} --output @matrix")
    assert spark.read.parquet(str(tmp_path / "matrix")).count() == 3
    with pytest.raises(SystemExit, match="no query called"):
        run(f"query --name nothing --data {small_dir}")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("load-history --source somewhere", "required: --store"),
        (
            "daily-chart --store somewhere --chart-date 25-12-2023",
            "not a date written yyyy-MM-dd",
        ),
    ],
)
def test_invalid_arguments_print_error_message(capsys, line, complaint):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
    assert complaint in capsys.readouterr().err
