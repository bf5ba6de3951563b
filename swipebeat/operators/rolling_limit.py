"""A rolling spending limit, updated on every transaction instead of on every refresh.

Each card's state is the list of its last accepted amounts. Accepting an amount depends on all
earlier decisions, which a window function cannot express, so the amounts are folded in order.

A hot card's messages are split into chunks (the ``piece`` column) that are folded in parallel. Each
chunk starts from a speculative state and is refolded until that equals the previous chunk's end
state. Accepted amounts soon evict the initial ones, so the second guess is nearly always right.
If a chunk's minimum amount exceeds the state's limit, the state passes through without a fold.
"""

import math
from dataclasses import dataclass, field
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_size,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from swipebeat.functions.rules import (
    AMOUNT_TOLERANCE,
    LimitPolicy,
    fires,
    ucl_from_amounts,
    rule_over_ucl,
)
from swipebeat.operators.card_profiles import get_last_n_transactions
from swipebeat.operators.columns import (
    bind_once,
    isin_large,
    with_columns_evaluated_once,
)
from swipebeat.scratch import cached

PIECE_ROWS = 20_000
# Chunk summaries are collected to the driver, so chunks grow past PIECE_ROWS to respect this cap.
MAX_PIECES = 4096
# After this many speculative passes, only chunks with a known start state are folded, so the work
# stays linear.
GUESSING_PASSES = 4

_PIECE = ["card_id", "piece"]
_STRETCH = 128

Amounts = tuple[float, ...]


@dataclass
class _ChunkSummary:
    """Driver-side summary of a chunk, with its end state for each start state evaluated so far."""

    number: int
    smallest: float
    start: Amounts = ()
    ends: dict[Amounts, Amounts] = field(default_factory=dict)


def get_initial_amounts(history: DataFrame, policy: LimitPolicy) -> DataFrame:
    """Return the ``amounts`` of each card's latest genuine transactions, oldest first."""
    recent = get_last_n_transactions(history, policy.transactions).dropna(
        subset="amount"
    )
    oldest_first = sort_array(collect_list(struct("transaction_dt", "amount")))
    return recent.groupBy("card_id").agg(oldest_first["amount"].alias("amounts"))


def roll_limits(
    transactions: DataFrame,
    lists: DataFrame,
    policy: LimitPolicy,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Compute each transaction's ``ucl``, adding its amount to the state unless ``over_limit``.

    ``lists`` holds each card's initial state, and its last transaction carries the final state in
    ``amounts``. ``piece_rows`` bounds the work per task and never changes the result.
    """
    boundaries = _find_chunk_boundaries(transactions, piece_rows)
    rows, start_states = (
        df.withColumn("piece", lit(0)) for df in (transactions, lists)
    )
    if boundaries:
        is_hot_card = isin_large("card_id", list(boundaries))
        boundary_table = pa.table(
            {"card_id": list(boundaries), "cuts": list(boundaries.values())}
        )
        # Chunks are numbered in reverse, so that every card's last chunk is 0.
        chunk_number = array_size(
            F.filter("cuts", lambda boundary: boundary >= col("msg_offset"))
        )
        rows = rows.join(
            broadcast(rows.sparkSession.createDataFrame(boundary_table)),
            "card_id",
            "left",
        )
        rows = rows.withColumn("piece", coalesce(chunk_number, "piece"))
        with cached(_collect_chunks(rows.filter(is_hot_card))) as chunks:
            resolved_states = _resolve_chunk_start_states(
                chunks, lists.filter(is_hot_card), policy
            )
        start_states = start_states.filter(~is_hot_card).unionByName(resolved_states)

    folded = _fold(_collect_chunks(rows).join(start_states, _PIECE, "left"), policy)
    exploded = posexplode(
        arrays_zip("offsets", "spent", col("rolled.limits").alias("limits"))
    )
    last_position = when(col("piece") == 0, size("spent") - 1).alias("closing")
    amount = col("col.spent")
    ucl = col("col.limits")
    return folded.select("card_id", "rolled.amounts", last_position, exploded).select(
        col("col.offsets").alias("msg_offset"),
        "card_id",
        amount.alias("amount"),
        ucl.alias("ucl"),
        fires(rule_over_ucl(amount, ucl)).alias("over_limit"),
        when(col("pos") == col("closing"), col("amounts")).alias("amounts"),
    )


def _find_chunk_boundaries(
    transactions: DataFrame, piece_rows: int
) -> dict[str, list[int]]:
    """Return the offsets after which a new chunk starts, for each card too large for one chunk."""
    counts = transactions.groupBy("card_id").count().filter(col("count") > piece_rows)
    hot_card_counts = dict(counts.orderBy(desc("count")).limit(MAX_PIECES).collect())
    if not hot_card_counts:
        return {}
    piece_rows = max(piece_rows, sum(hot_card_counts.values()) // MAX_PIECES)
    num_quantiles = math.ceil(max(hot_card_counts.values()) / piece_rows)
    probabilities = lit([i / num_quantiles for i in range(num_quantiles)])
    num_chunks = ceil(col("rows") / piece_rows)
    boundaries = F.filter(
        "quantiles",
        lambda _, i: (i > 0) & (i * num_chunks % num_quantiles < num_chunks),
    )
    return dict(
        transactions.filter(isin_large("card_id", list(hot_card_counts)))
        .groupBy("card_id")
        .agg(
            percentile_approx("msg_offset", probabilities).alias("quantiles"),
            F.count("*").alias("rows"),
            F.max("msg_offset").alias("last"),
        )
        .select(
            "card_id", F.filter(boundaries, lambda boundary: boundary < col("last"))
        )
        .collect()
    )


def _resolve_chunk_start_states(
    pieces: DataFrame, lists: DataFrame, policy: LimitPolicy
) -> DataFrame:
    """Return the start state of every chunk of the hot cards."""
    chunks_by_card: dict[str, list[_ChunkSummary]] = {}
    min_amounts = pieces.select(*_PIECE, array_min("spent")).collect()
    for card, *summary in sorted(min_amounts, reverse=True):
        chunks_by_card.setdefault(card, []).append(_ChunkSummary(*summary))
    limit_cache: dict[Amounts, float | None] = {(): None}

    def collect_states_and_cache_limits(
        rows: DataFrame, *keys: str
    ) -> dict[tuple, Amounts]:
        collected = rows.select(
            *keys, "amounts", ucl_from_amounts(col("amounts"), policy.sigmas)
        ).collect()
        limit_cache.update((tuple(amounts), limit) for *_, amounts, limit in collected)
        return {tuple(key): tuple(amounts) for *key, amounts, _ in collected}

    def create_start_states_df(
        card_chunks: list[tuple[str, _ChunkSummary]],
    ) -> DataFrame:
        rows = [
            {"card_id": card, "piece": c.number, "amounts": c.start}
            for card, c in card_chunks
        ]
        types = {
            "card_id": pa.string(),
            "piece": pa.int32(),
            "amounts": pa.list_(pa.float64()),
        }
        return pieces.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, pa.schema(types))
        )

    initial_states = collect_states_and_cache_limits(lists, "card_id")
    for iteration in count():
        max_per_card = None if iteration < GUESSING_PASSES else 1
        pending = [
            (card, chunk)
            for card, chunks in chunks_by_card.items()
            for chunk in _propagate_start_states(
                initial_states.get((card,), ()), chunks, limit_cache
            )[:max_per_card]
        ]
        if not pending:
            break
        folded = _fold(
            pieces.join(broadcast(create_start_states_df(pending)), _PIECE), policy
        )
        end_states = collect_states_and_cache_limits(
            folded.select(*_PIECE, "rolled.amounts"), *_PIECE
        )
        for card, chunk in pending:
            chunk.ends[chunk.start] = end_states[card, chunk.number]
    return create_start_states_df(
        [(card, chunk) for card, chunks in chunks_by_card.items() for chunk in chunks]
    )


def _propagate_start_states(
    amounts: Amounts,
    pieces: list[_ChunkSummary],
    limit_cache: dict[Amounts, float | None],
) -> list[_ChunkSummary]:
    """Set each chunk's most likely start state and return the chunks that still need folding."""
    pending = []
    for chunk in pieces:
        chunk.start, limit = amounts, limit_cache[amounts]
        if limit is not None and chunk.smallest - limit > AMOUNT_TOLERANCE:
            continue
        if amounts not in chunk.ends:
            pending.append(chunk)
        latest_end = next(reversed(chunk.ends.values()), amounts)
        amounts = chunk.ends.get(amounts, latest_end)
    return pending


def _collect_chunks(rows: DataFrame) -> DataFrame:
    """Return one row per chunk, with its sorted ``offsets`` and their amounts in ``spent``."""
    sorted_messages = sort_array(collect_list(struct("msg_offset", "amount"))).alias(
        "in_order"
    )
    offsets = col("in_order.msg_offset")
    spent = col("in_order.amount")
    grouped = rows.groupBy(_PIECE).agg(sorted_messages)
    return grouped.select(*_PIECE, offsets.alias("offsets"), spent.alias("spent"))


def _fold(pieces: DataFrame, policy: LimitPolicy) -> DataFrame:
    """Add ``rolled``: the ``limits`` applied to a chunk's amounts, and its end state ``amounts``."""
    empty_array = array().cast("array<double>")

    def make_accumulator(amounts: Column, limits: Column) -> Column:
        acc = struct(amounts, limits)
        return acc.cast("struct<amounts:array<double>,limits:array<double>>")

    def fold_amount(acc: Column, amount: Column) -> Column:
        appended = array_append(acc["amounts"], amount)
        length = least(size(appended), lit(policy.transactions))
        latest_amounts = F.slice(appended, -length, policy.transactions)
        return bind_once(
            ucl_from_amounts(acc["amounts"], policy.sigmas),
            lambda limit: make_accumulator(
                when(rule_over_ucl(amount, limit), acc["amounts"]).otherwise(
                    latest_amounts
                ),
                array_append(acc["limits"], limit),
            ),
        )

    # Appending copies the array, so limits are accumulated in small batches and then concatenated.
    def fold_batch(acc: Column, batch_start: Column) -> Column:
        return aggregate(
            F.slice("spent", batch_start, _STRETCH),
            make_accumulator(acc["amounts"], empty_array),
            fold_amount,
            lambda result: make_accumulator(
                result["amounts"], concat(acc["limits"], result["limits"])
            ),
        )

    batch_starts = sequence(lit(1), size("spent"), lit(_STRETCH))
    initial_acc = make_accumulator(coalesce("amounts", empty_array), empty_array)
    return with_columns_evaluated_once(
        pieces, rolled=aggregate(batch_starts, initial_acc, fold_batch)
    )
