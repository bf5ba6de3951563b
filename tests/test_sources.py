"""Tests for delimited text I/O, CSV exports and file-backed tables."""

import csv
import json
import random
import shutil
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from swipebeat import scratch
from swipebeat.sources import exports, files
from swipebeat.sources.delimited import (
    scan_csv_in_order,
    scan_csv_positional,
    scan_lines,
    write_delimited,
)
from swipebeat.sources.headed_csv import scan_csv_inferred
from swipebeat.sources.tables import (
    BatchPartitionedTable,
    DelimitedTable,
    KeyedTable,
    SnapshotTable,
)
from tests.comparing import assert_rows, collect_sorted_rows
from tests.feeding import deliver_lines
from tests.odd_tables import EDGE_CASE_IDS


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "k string, v string").coalesce(1)


def create_failing_df(spark):
    return create_key_value_df(spark, ("a", "b")).withColumn(
        "v", raise_error("source went away").cast("string")
    )


@settings(max_examples=5, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(st.text("\\N013\"',#\t\r\n\0 é\ufeff\u2028", max_size=6), min_size=60),
    st.sampled_from(",\t"),
)
def test_delimited_file_round_trips_arbitrary_text(spark, tmp_path_factory, texts, sep):
    path = str(tmp_path_factory.mktemp("text") / "out")
    rows = [
        (text, text) for text in [*texts, None, "  ", r"\134", r"\012", *EDGE_CASE_IDS]
    ]
    write_delimited(create_key_value_df(spark, *rows), path, sep)
    actual_df = scan_csv_positional(
        spark.read, path, "k string, v string", sep, escaped=True
    )
    assert_rows(actual_df, rows)


def test_delimited_file_preserves_leading_byte_order_mark(spark, tmp_path):
    path = str(tmp_path / "out")
    rows = [("\ufeffa", "\ufeff")]
    write_delimited(create_key_value_df(spark, *rows), path)
    assert_rows(
        scan_csv_positional(spark.read, path, "k string, v string", escaped=True), rows
    )


def test_external_files_are_read_without_unescaping(spark, tmp_path):
    (tmp_path / "ids.csv").write_bytes(b"CORP\\0123,a\\134\r\nplain,b\r\n")
    df = scan_csv_positional(spark.read, str(tmp_path), "k string, v string")
    assert_rows(df, [(r"CORP\0123", r"a\134"), ("plain", "b")])


def test_scan_lines_splits_on_lf_or_crlf(spark, tmp_path):
    (tmp_path / "log").write_bytes(b"unix\nwindows\r\n\r\nin\rside\nkept\r\r\nlast")
    lines = [line for (line,) in scan_lines(spark.read, str(tmp_path)).collect()]
    assert lines == ["unix", "windows", "", "in\rside", "kept\r", "last"]


def test_delimited_table_round_trips_doubles_and_timestamps(spark, tmp_path):
    timestamps = [
        datetime(2023, 11, 5, 4, 0, 0, 123456, UTC),
        datetime(1850, 1, 1, tzinfo=UTC),
        None,
    ]
    rows = list(zip(timestamps, [0.1 + 0.2, -1e300, None], strict=True))
    table = DelimitedTable(spark, str(tmp_path))
    table.replace(spark.createDataFrame(rows, "moment timestamp, number double"))
    assert_rows(table.read(), rows)


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path, configured):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for numbers in (range(20), range(20, 900), range(900, 1000)):
        path = deliver_lines(tmp_path, map(str, numbers))
    ordered_df = scan_csv_in_order(spark, path, "n int").orderBy("line_no")
    assert [row.n for row in ordered_df.collect()] == list(range(1000))


def test_infers_majority_types_and_rejects_rows_regardless_of_column_pruning(
    spark, tmp_path
):
    lines = [
        "flag,count,share,a.b:c,code",
        "TRUE,1,1,x,007",
        "false,2,0.5,,008",
        "true,3,,y,009",
    ]
    path = deliver_lines(
        tmp_path, [*lines, "true,many,1,x,1", "true,1", "true,1,1,x,1,surplus"]
    )
    records_df = scan_csv_inferred(spark, path, expected={"code": "string"})
    assert [dtype for _, dtype in records_df.dtypes[:5]] == [
        "boolean",
        "bigint",
        "double",
        "string",
        "string",
    ]
    valid_df = records_df.filter("reject_reason IS NULL")
    assert collect_sorted_rows(valid_df, "code") == [("007",), ("008",), ("009",)]
    assert valid_df.count() == 3
    assert_rows(
        records_df.groupBy("reject_reason").count(),
        [(None, 3), ("bad_value", 1), ("field_count", 2)],
    )
    with pytest.raises(ValueError, match="no column 'colour'"):
        scan_csv_inferred(spark, path, expected={"colour": "string"})


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_read_across_multiple_partitions(
    spark, tmp_path, configured, line_end
):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng, tokens = random.Random(1), ["a", "é", ",", '"', "\n", "\r\n", " ", "\\", "#"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 12))) for _ in range(800)]
    rows = [
        *zip(range(400), texts[:400], texts[400:], strict=True),
        (400, "long\n" * 700, "x"),
    ]
    with open(tmp_path / "posts.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "post", "reply"), *rows]
        )
    path = str(tmp_path)
    assert spark.read.text(path).select(spark_partition_id()).distinct().count() > 10
    assert_rows(
        scan_csv_inferred(spark, path, multiline=True), [(*row, None) for row in rows]
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_every_line_after_header_is_parsed_or_rejected(spark, tmp_path, multiline):
    # The unbalanced quotes and malformed lines are synthetic test data.
    deliver_lines(tmp_path, ["n,text", "1,a", "", "  ", "n,text", '2,5" nail', "3,#b"])
    path = deliver_lines(tmp_path, ["n,text", '"4,never closed', "5,c", "6,d"])
    records_df = scan_csv_inferred(spark, path, multiline=multiline)
    assert records_df.count() == 9
    assert collect_sorted_rows(records_df.filter("reject_reason IS NULL"), "n") == [
        (1,),
        (2,),
        (3,),
        (5,),
        (6,),
    ]
    with pytest.raises(ValueError, match="same header"):
        scan_csv_inferred(spark, deliver_lines(tmp_path, ["text,n"]))


def test_export_per_key_preserves_edge_case_ids_and_removes_stale_partitions(
    spark, tmp_path
):
    path = str(tmp_path / "out")
    rows = [(key, key) for key in [*EDGE_CASE_IDS, "../up", "7", "a\r\nb", "c\rd"]]
    exports.write_csv_per_key(create_key_value_df(spark, ("old", "x")), "k", path)
    exports.write_csv_per_key(create_key_value_df(spark, *rows), "k", path)
    assert_rows(exports.read_csv_export(spark, path, "k string, v string"), rows)
    assert len(list((tmp_path / "out").glob("id=*"))) == len(rows)


@pytest.mark.parametrize("kind", [SnapshotTable, DelimitedTable])
def test_failed_replace_leaves_table_unchanged(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version = table.replace(create_key_value_df(spark, ("a", "1")))
    first_snapshot_df = table.read()
    with pytest.raises(Exception, match="source went away"):
        table.replace(create_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [("a", "1")]
    table.replace(create_key_value_df(spark, ("b", "2")))
    assert (
        collect_sorted_rows(table.read()),
        collect_sorted_rows(first_snapshot_df),
    ) == ([("b", "2")], [("a", "1")])
    assert first_version.folder in table.obsolete_folders()
    assert table.current().folder not in table.obsolete_folders()


@pytest.mark.parametrize("shares", [(0, 0), (100, 100), (0, 100), (100, 0)])
def test_keyed_table_preserves_rows_across_compaction_and_snapshot_expiry(
    spark, tmp_path, shares
):
    table = KeyedTable(spark, str(tmp_path / "table"), ["k"])
    base_files = table.upsert(
        create_key_value_df(spark, ("a", "1"), ("b", "1"), (None, "1"))
    ).inputFiles()
    table.upsert(create_key_value_df(spark, ("b", "2"), ("c", "2"), (None, "2")))
    with pytest.raises(Exception, match="source went away"):
        table.upsert(create_failing_df(spark))
    expected = {"a": "1", "b": "2", None: "2"}
    for rewrite_share, value in zip(shares, ["3", None], strict=True):
        table.upsert(create_key_value_df(spark, ("c", value)))
        expected["c"] = value
        assert_rows(table.read(), expected.items())
        table.compact(rewrite_share=rewrite_share)
    assert (base_files[0] in table.read().inputFiles()) == (0 not in shares)

    obsolete_dirs = table.obsolete_folders()

    def ignore_obsolete(parent, names):
        return [name for name in names if f"{parent}/{name}" in obsolete_dirs]

    table_copy = KeyedTable(
        spark,
        shutil.copytree(table.path, f"{tmp_path}/copy", ignore=ignore_obsolete),
        ["k"],
    )
    table_copy.upsert(create_key_value_df(spark, ("d", "4")))
    assert obsolete_dirs
    assert_rows(table_copy.read(), [*expected.items(), ("d", "4")])


def test_file_operations_per_batch_do_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    batch_df = spark.sql("SELECT 'a' k, 1 v")
    op_counts = []
    for name in ("list_names", "read_json", "size_in_bytes"):

        def counting_wrapper(*args, original_fn=getattr(files, name)):
            result = original_fn(*args)
            op_counts.append(len(result) if isinstance(result, list) else 1)
            return result

        monkeypatch.setattr(files, name, counting_wrapper)

    def measure_last_batch_file_ops(num_upserts):
        for _ in range(num_upserts):
            op_counts.clear()
            table.upsert(batch_df)
        table.compact(rewrite_share=0)
        return sum(op_counts)

    measure_last_batch_file_ops(2)
    assert (
        len({measure_last_batch_file_ops(num_upserts) for num_upserts in (1, 1, 9, 1)})
        == 1
    )


def test_concurrent_write_conflict_raises(spark, tmp_path, monkeypatch):
    slow_writer = SnapshotTable(spark, str(tmp_path))
    fast_writer = SnapshotTable(spark, str(tmp_path))
    original_write = slow_writer._write

    def write_with_concurrent_commit(df, folder):
        original_write(df, folder)
        fast_writer.replace(create_key_value_df(spark, ("a", "fast")))

    monkeypatch.setattr(slow_writer, "_write", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        slow_writer.replace(create_key_value_df(spark, ("a", "slow")))
    assert len(slow_writer.versions()) == 1


def test_upsert_rejects_schema_mismatch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.upsert(create_key_value_df(spark, ("a", "1")))
    with pytest.raises(ValueError, match="has the columns"):
        table.upsert(create_key_value_df(spark, ("a", "2")).withColumn("v", lit(2)))


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchPartitionedTable(spark, str(tmp_path))
    for batch_id, value in [(0, "x"), (1, "lost"), (1, "y")]:
        table.write(create_key_value_df(spark, ("a", value)), batch_id)
    with pytest.raises(Exception, match="source went away"):
        table.write(create_failing_df(spark), 2)
    assert_rows(table.read(), [("a", "x", 0), ("a", "y", 1)])


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
