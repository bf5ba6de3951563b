"""Tests that every file stream reads late files with an old modification time, as after ``mv``."""

import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from swipebeat.sources.delimited import scan_csv_positional, scan_lines
from swipebeat.sources.raw import CLICK_FIELDS, read_raw_stream
from swipebeat.streaming.feeds import read_file_stream
from tests.feeding import deliver_lines


def arriving_messages(spark, folder, days_old):
    message = {
        "msg_offset": days_old,
        "received_at": "2024-01-01T00:00:00Z",
        "payload": "{}",
    }
    return read_file_stream(
        spark, deliver_lines(folder, [json.dumps(message)], days_old)
    )


def arriving_lines(spark, folder, days_old):
    return scan_lines(
        spark.readStream, deliver_lines(folder, ["s,u,0,1,2023-12-24"], days_old)
    )


def arriving_records(spark, folder, days_old):
    path = deliver_lines(folder, ["n,u,20231224"], days_old)
    return scan_csv_positional(spark.readStream, path, CLICK_FIELDS)


def arriving_parquet(spark, folder, days_old):
    path = folder / "song_artists.parquet" / f"{days_old}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"songid": ["s"], "artistid": ["a"]}), path)
    os.utime(path, (time.time() - 86_400 * days_old,) * 2)
    return read_raw_stream(spark, str(folder), "song_artists")


@pytest.mark.parametrize(
    "arriving", [arriving_messages, arriving_lines, arriving_records, arriving_parquet]
)
def test_reads_month_old_file_arriving_after_first_batch(spark, tmp_path, arriving):
    batch_sizes = []
    for days_old in (0, 30):
        writer = arriving(spark, tmp_path / "in", days_old).writeStream.trigger(
            availableNow=True
        )
        writer = writer.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert batch_sizes == [1, 1]
