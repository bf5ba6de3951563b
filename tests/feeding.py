"""Helpers for writing streaming input files and injecting failures. Test messages are synthetic."""

import itertools
import json
import os
import time
from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from swipebeat.streaming.base import StreamJob

_STOP_MESSAGE = "stopped by the test"
_original_foreach_batch = DataStreamWriter.foreachBatch
_delivery_counter = itertools.count()


def deliver_lines(folder: Path, lines: Iterable[str], days_old: int = 0) -> str:
    """Write a file to ``folder`` with the latest mtime so far, unless backdated by ``days_old``."""
    file_number = next(_delivery_counter)
    folder.mkdir(exist_ok=True)
    temp_file = folder / ".draft"
    temp_file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    os.utime(temp_file, (time.time() + file_number - 86_400 * days_old,) * 2)
    temp_file.rename(folder / f"delivery-{file_number:05d}")
    return str(folder)


def deliver_messages(folder: Path, messages: Iterable[dict]) -> str:
    """Write ``messages`` to ``folder`` as one JSON Lines file."""
    lines = (
        json.dumps(message, default=lambda dt: dt.isoformat()) for message in messages
    )
    return deliver_lines(folder, lines)


def split_into_batches(rows: list, num_batches: int) -> list[list]:
    """Split ``rows`` into ``num_batches`` consecutive batches of roughly equal size."""
    return [
        rows[len(rows) * i // num_batches : len(rows) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


def run_with_restarts(
    make_job: Callable[[], StreamJob], rows: list, deliver: Callable[[list], DataFrame]
) -> StreamJob:
    """Feed ``rows`` to a job in three batches, restarting it before each.

    The second batch fails after all its writes but before Spark commits it, which forces a replay.
    """
    for batch_index, batch in enumerate(split_into_batches(rows, 3)):
        source = deliver(batch)
        if batch_index == 1:
            expect_failure = pytest.raises(StreamingQueryException, match=_STOP_MESSAGE)
            with pytest.MonkeyPatch.context() as patch, expect_failure:
                patch.setattr(
                    DataStreamWriter, "foreachBatch", _foreach_batch_then_fail
                )
                make_job().run(source)
        job = make_job()
        job.run(source)
    return job


def fail_once(monkeypatch, target: object, method_name: str) -> None:
    """Patch a method to raise on its next call only, simulating a job failure at that point."""
    original_method = getattr(target, method_name)

    def restore_and_fail(*_args, **_kwargs):
        monkeypatch.setattr(target, method_name, original_method)
        raise InterruptedError(_STOP_MESSAGE)

    monkeypatch.setattr(target, method_name, restore_and_fail)


def _foreach_batch_then_fail(
    writer: DataStreamWriter, handle: Callable
) -> DataStreamWriter:
    def handle_then_fail(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id)
        raise InterruptedError(_STOP_MESSAGE)

    return _original_foreach_batch(writer, handle_then_fail)
