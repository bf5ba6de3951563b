"""Document sharding by consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has a preference order over the slots of a prime-sized lookup table, derived only from
its name. Shards claim their most preferred free slot in round-robin order, so slot counts differ by
at most one, and adding or removing a shard moves few documents between the other shards.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from swipebeat.operators.columns import quoted

TABLE_SIZE = 65_537
# The lookup table is broadcast; this limit keeps it to a few tens of megabytes.
MAX_TABLE_SIZE = 2_000_003


def make_shard_names(count: int) -> list[str]:
    """Return ``count`` shard names: ``shard-00000``, ``shard-00001`` and so on."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(
    shards: Sequence[str], table_size: int = TABLE_SIZE
) -> list[str]:
    """Return the shard that owns each slot. The order of ``shards`` does not affect the result."""
    if not 2 <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(
            f"table_size must be a prime up to {MAX_TABLE_SIZE}, not {table_size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= table_size:
        raise ValueError(
            f"give between 1 and {table_size} shards, all with different names"
        )
    owners: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _iter_slot_preferences(shard, table_size)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, table_size):
        owners[next(slot for slot in preferences if slot not in owners)] = shard
    return [owners[slot] for slot in range(table_size)]


def assign_shards(
    documents: DataFrame,
    shards: Sequence[str],
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any input columns with those names.

    No shuffle is required. Rows with equal ``key_cols`` values, including nulls, are assigned to the
    same shard, and duplicate rows are preserved. Empty input produces empty output.
    """
    owners = build_lookup_table(shards, table_size)
    shard_to_index = {shard: index for index, shard in enumerate(shards)}
    owner_indices = split(
        lit(",".join(str(shard_to_index[shard]) for shard in owners)), ","
    )
    lookup = (
        documents.sparkSession.range(1, numPartitions=1)
        .select(posexplode(owner_indices.cast("array<int>")).alias("slot", "number"))
        .select("slot", lit(list(shards))[col("number")].alias("shard"))
    )
    slot = pmod(xxhash64(*map(quoted, key_cols)), lit(table_size)).cast("int")
    with_slot = documents.withColumn("slot", slot).drop("shard")
    return with_slot.join(broadcast(lookup), "slot").select(
        *map(quoted, with_slot.columns), "shard"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to the new directory ``path``, with one ``shard=<name>`` partition per shard.

    A shard that is too large for one task is split across multiple files.
    """
    sharded.drop("slot").hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path
    )


def _iter_slot_preferences(shard: str, table_size: int) -> Iterator[int]:
    """Return the shard's slot permutation. The table size is prime, so any step covers all slots."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    step = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * step) % table_size for i in range(table_size))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
