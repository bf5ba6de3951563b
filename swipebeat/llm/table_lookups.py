"""Hash lookups from corpus chunks into stored tables of any size.

If the tables fit in an executor's page cache, each worker memory-maps all shards and no shuffle is
needed. Otherwise, lookup requests are shuffled to tasks that map one shard at a time, and the
responses are cogrouped with the chunk that requested them. Both strategies return the same rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from swipebeat.llm.hash_arrays import HashTable
from swipebeat.llm.workers import iter_chunk_slices
from swipebeat.scratch import materialize
from swipebeat.shipping import ship_library

MAX_MAPPED_BYTES = 8 << 30

_MAPPED_CHUNK_BYTES = 2 << 20
_ROUTED_CHUNK_BYTES = 16 << 20
_LOOKUP_REQUEST_SCHEMA = "piece long, table long, shard long, hashes binary"

Chunk = pa.RecordBatch | pa.Table
LookupFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CorpusPass:
    """A single pass, with hash table lookups, over rows that have a ``text`` column.

    ``consume`` receives each chunk with one lookup function per table and yields batches matching
    ``schema``. ``questions`` returns the hashes that a chunk will look up in each table.
    """

    tables: Sequence[HashTable]
    questions: Callable[[Chunk], Sequence[np.ndarray]]
    consume: Callable[
        [Iterator[tuple[Chunk, Sequence[LookupFn]]]], Iterator[pa.RecordBatch]
    ]
    schema: str

    def over(
        self, df: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Run the pass, choosing a lookup strategy based on the tables' size and location."""
        ship_library(df.sparkSession)
        all_mounted = all(table.mounted for table in self.tables)
        if all_mounted and sum(table.size for table in self.tables) <= max_mapped_bytes:
            return df.mapInArrow(self._consume_mapped, self.schema)
        return self._routed(df)

    def _consume_mapped(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lookup_fns = [
            partial(table.find, shards=cache(table.read)) for table in self.tables
        ]
        return self.consume(
            (batch[chunk_slice], lookup_fns)
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"], _MAPPED_CHUNK_BYTES)
        )

    def _routed(self, df: DataFrame) -> DataFrame:
        staged = materialize(df.withColumn("piece", monotonically_increasing_id()))
        total_bytes = (
            staged.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[0]
            or 0
        )
        chunk_id = pmod(xxhash64("piece"), lit(total_bytes // _ROUTED_CHUNK_BYTES + 1))

        def group_by_chunk() -> GroupedData:
            return (
                staged.withColumn("piece", chunk_id)
                .toDF(*staged.columns)
                .groupBy("piece")
            )

        responses = (
            group_by_chunk()
            .applyInArrow(lambda chunk: self._ask(chunk), _LOOKUP_REQUEST_SCHEMA)
            .repartition("table", "shard")
            .sortWithinPartitions("table", "shard")
            .mapInArrow(self._answer, f"{_LOOKUP_REQUEST_SCHEMA}, rows binary")
        )
        cogrouped = group_by_chunk().cogroup(responses.groupBy("piece"))
        return cogrouped.applyInArrow(
            lambda left, right: self._consume_answers(left, right), self.schema
        )

    def _ask(self, chunk: pa.Table) -> pa.Table:
        requests = []
        for table_index, hashes in enumerate(map(np.unique, self.questions(chunk))):
            request_key = {"piece": chunk["piece"][0].as_py(), "table": table_index}
            for shard, indices in self.tables[table_index].by_shard(hashes):
                requests.append(
                    request_key | {"shard": shard, "hashes": hashes[indices].tobytes()}
                )
        return pa.Table.from_pylist(requests)

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_fns = [
            partial(table.find, shards=lru_cache(1)(table.read))
            for table in self.tables
        ]
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["hashes"]):
                results = [
                    lookup_fns[request["table"]](
                        np.frombuffer(request["hashes"], np.uint64)
                    ).tobytes()
                    for request in batch[chunk_slice].to_pylist()
                ]
                yield batch[chunk_slice].append_column("rows", pa.array(results))

    def _consume_answers(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        def make_lookup_fn(table_index: int) -> LookupFn:
            table_responses = responses.filter(
                pc.field("table") == table_index
            ).sort_by("shard")
            keys = np.frombuffer(
                b"".join(table_responses["hashes"].to_pylist()), np.uint64
            )
            rows = np.frombuffer(b"".join(table_responses["rows"].to_pylist())).reshape(
                len(keys), -1
            )
            return lambda hashes: rows[np.searchsorted(keys, hashes)]

        lookup_fns = [
            make_lookup_fn(table_index) for table_index in range(len(self.tables))
        ]
        return pa.Table.from_batches(self.consume(iter([(chunk, lookup_fns)])))
