"""Sorted, memory-mapped lookup tables from 64-bit hashes to numeric rows, aggregated by Spark.

The leading bits of a hash select its shard, so shards are balanced regardless of data skew. Within
a shard file, the next bits index a bucket directory, and the sorted array stores only the bits
after those. Rows repeat often, so they are dictionary-encoded. Each entry takes about seven bytes.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from swipebeat.llm.word_arrays import lengths_to_offsets, extend_hashes, find_run_starts
from swipebeat.session import changed_settings

BLOCK_SCHEMA = "shard int, hashes binary, rows binary"

# Entries a task pre-aggregates before flushing. Counts up to 2 ** 24 are exact in float32.
_BUFFER_ENTRIES = 1 << 21
_ENTRIES_PER_BUCKET = 8
# The shuffle files are larger than the table and are not needed once it is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Shard:
    """Sorted entries for one hash range, with the common prefix bits shifted out."""

    def __init__(
        self,
        directory: np.ndarray,
        tails: np.ndarray,
        codes: np.ndarray,
        rows: np.ndarray,
    ):
        self.arrays = {
            "directory": directory,
            "tails": tails,
            "codes": codes,
            "rows": rows,
        }

    @classmethod
    def of(cls, hashes: np.ndarray, rows: np.ndarray, tail_bits: int) -> "Shard":
        """Build a shard from sorted hashes and their rows. Code 0 is the zero row, for misses."""
        bucket_bits = max(1, (len(hashes) // _ENTRIES_PER_BUCKET).bit_length())
        buckets, tails = _split_hashes(hashes, bucket_bits, tail_bits)
        directory = lengths_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits))
        row_hashes = np.zeros(len(rows), np.uint64)
        for column in rows.view(np.uint64).T:
            row_hashes = extend_hashes(row_hashes, column)
        codes, unique_row_hashes = pd.factorize(row_hashes)
        row_dictionary = np.zeros((len(unique_row_hashes) + 1, rows.shape[1]))
        row_dictionary[codes + 1] = rows
        # Append a sentinel so a search that runs past the last entry stays in bounds.
        tails = np.pad(tails, (0, 1))
        codes = np.pad(codes + 1, (0, 1))
        return cls(_downcast(directory), tails, _downcast(codes), row_dictionary)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the row for each hash by binary search within its directory bucket."""
        directory, tails, codes, rows = self.arrays.values()
        buckets, query_tails = _split_hashes(
            hashes, len(directory).bit_length() - 1, 8 * tails.itemsize
        )
        pos = directory[buckets].astype(np.intp)
        end = directory[buckets + 1].astype(np.intp)
        for power in reversed(range(int(np.max(end - pos, initial=0)).bit_length())):
            probe = np.minimum(pos + (1 << power), end)
            pos = np.where((probe < end) & (tails[probe] <= query_tails), probe, pos)
        return rows.take(
            codes[pos] * ((pos < end) & (tails[pos] == query_tails)), axis=0
        )


@dataclass(frozen=True)
class HashTable:
    """A table stored as ``2 ** shard_bits`` files in a folder accessible to all executors.

    With 32 ``tail_bits``, the false positive rate is about one in a billion regardless of table
    size; with 64, full hashes are stored. ``summary`` is the element-wise sum of the per-shard
    statistics computed during ``build``.
    """

    folder: str
    columns: int
    shard_bits: int
    tail_bits: int = 32
    size: int = 0
    summary: list[float] = field(default_factory=list)

    @property
    def mounted(self) -> bool:
        """Whether the files can be memory-mapped instead of downloaded."""
        return self.folder.startswith("file:")

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash."""
        return _downcast(hashes >> (64 - self.shard_bits))

    def by_shard(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group hashes by shard, yielding ``(shard_id, indices)`` for each non-empty group."""
        shard_ids = self.shard_of(hashes)
        order = np.argsort(shard_ids, kind="stable")
        offsets = [*find_run_starts(shard_ids[order]).tolist(), len(order)]
        return (
            (int(shard_ids[order[start]]), order[start:end])
            for start, end in zip(offsets, offsets[1:], strict=False)
        )

    def find(self, hashes: np.ndarray, shards: Callable[[int], Shard]) -> np.ndarray:
        """Return each hash's row, or zeros if absent. ``shards`` is ``read``, optionally cached."""
        rows = np.empty((len(hashes), self.columns))
        for shard_id, indices in self.by_shard(hashes):
            rows[indices] = shards(shard_id).find(hashes[indices] << self.shard_bits)
        return rows

    def read(self, shard_id: int) -> Shard:
        """Memory-map a shard, or download it if the storage is not mounted."""
        filesystem, path = self._locate(shard_id)
        with (
            pa.memory_map(path) if self.mounted else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        *index_arrays, rows = (np.asarray(column.values) for column in batch.columns)
        return Shard(*index_arrays, rows.reshape(-1, self.columns))

    def write(self, shard_id: int, shard: Shard) -> int:
        """Write a shard and return its size in bytes. The write is atomic, so retries are safe."""
        filesystem, path = self._locate(shard_id)
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, values.size], values.ravel())
                for name, values in shard.arrays.items()
            }
        )
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, path)
        return batch.nbytes

    def blocks(
        self, entries: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate a task's ``(hashes, rows)`` per buffer and serialise the sums by shard."""
        hashes = np.empty(_BUFFER_ENTRIES, np.uint64)
        rows = np.empty((_BUFFER_ENTRIES, self.columns), np.float32)
        offset = 0
        for pending_hashes, pending_rows in entries:
            while num_to_copy := min(len(pending_hashes), _BUFFER_ENTRIES - offset):
                hashes[offset : offset + num_to_copy], pending_hashes = np.split(
                    pending_hashes, [num_to_copy]
                )
                rows[offset : offset + num_to_copy], pending_rows = np.split(
                    pending_rows, [num_to_copy]
                )
                offset = (offset + num_to_copy) % _BUFFER_ENTRIES
                if not offset:
                    yield self._packed(*_sum_by_hash(hashes, rows))
        if offset:
            yield self._packed(*_sum_by_hash(hashes[:offset], rows[:offset]))

    def build(
        self,
        blocks: DataFrame,
        finalise_rows: Callable[[np.ndarray], np.ndarray],
        compute_stats: Callable[[np.ndarray], list[float]],
    ) -> "HashTable":
        """Sum all tasks' ``blocks`` by hash, apply ``finalise_rows`` and write each shard."""
        spark = blocks.sparkSession

        def build_shard(shard_blocks: pa.Table) -> pa.Table:
            hashes, rows = _sum_by_hash(
                *self._unpacked(shard_blocks.drop_null()), np.float64
            )
            rows = finalise_rows(rows)
            shard = Shard.of(hashes << self.shard_bits, rows, self.tail_bits)
            size = self.write(shard_blocks["shard"][0].as_py(), shard)
            return pa.table(
                {"figures": [[float(stat) for stat in (size, *compute_stats(rows))]]}
            )

        num_shards = 1 << self.shard_bits
        all_shard_ids = spark.range(num_shards).select(
            col("id").cast("int").alias("shard")
        )
        shard_stats = (
            blocks.unionByName(all_shard_ids, allowMissingColumns=True)
            .repartitionById(num_shards, col("shard"))
            .groupBy("shard")
            .applyInArrow(build_shard, "figures array<double>")
            .select(posexplode("figures"))
        )
        with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
            totals = shard_stats.groupBy("pos").sum("col").collect()
        size, *summary = (total for _, total in sorted(totals))
        return replace(self, size=int(size), summary=summary)

    def _packed(self, hashes: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        shard_ids = self.shard_of(hashes)
        shard_starts = find_run_starts(shard_ids)
        compress = partial(pa.compress, codec="zstd", asbytes=True)
        return pa.record_batch(
            {
                "shard": shard_ids[shard_starts].astype(np.int32),
                "hashes": [
                    part.tobytes() for part in np.split(hashes, shard_starts[1:])
                ],
                "rows": [
                    compress(part.tobytes())
                    for part in np.split(rows, shard_starts[1:])
                ],
            }
        )

    def _unpacked(self, shard_blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hash_buffers = shard_blocks["hashes"].to_pylist()
        row_bytes = b"".join(
            pa.decompress(
                compressed_rows, len(hash_buffer) // 8 * self.columns * 4, "zstd"
            )
            for hash_buffer, compressed_rows in zip(
                hash_buffers, shard_blocks["rows"].to_pylist(), strict=True
            )
        )
        rows = np.frombuffer(row_bytes, np.float32).reshape(-1, self.columns)
        return np.frombuffer(b"".join(hash_buffers), np.uint64), rows

    def _locate(self, shard_id: int) -> tuple[fs.FileSystem, str]:
        # Hadoop and Arrow use different URI schemes for S3.
        uri = f"{self.folder}/{shard_id}.arrow".replace("s3a://", "s3://", 1)
        return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _sum_by_hash(
    hashes: np.ndarray, rows: np.ndarray, dtype: type = np.float32
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the sum of the rows for each."""
    unique_hashes, group_ids = np.unique(hashes, return_inverse=True)
    sums = np.empty((len(unique_hashes), rows.shape[1]), dtype)
    for column, values in enumerate(rows.T):
        sums[:, column] = np.bincount(group_ids, values, len(unique_hashes))
    return unique_hashes, sums


def _split_hashes(
    hashes: np.ndarray, bucket_bits: int, tail_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    tails = (hashes << bucket_bits) >> (64 - tail_bits)
    return (hashes >> (64 - bucket_bits)).view(np.int64), tails.astype(
        f"uint{tail_bits}"
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
