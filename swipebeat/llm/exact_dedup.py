"""Exact deduplication that resolves heavy-hitter texts without shuffling their rows.

A Misra-Gries summary finds candidate heavy-hitter digests and an exact count verifies them. The
row to keep for each is broadcast, so their duplicates are resolved map-side. Every other digest
accounts for at most ``1 / (num_counters + 1)`` of the rows and goes through a regular shuffle.

Texts must match exactly; null is treated as empty. The row with the largest ``doc_id`` is kept,
with null ids ranked lowest. If rows tie on both text and id, exactly one is kept. Empty input
produces empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lower,
    monotonically_increasing_id,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from swipebeat.llm.rows import first_row_per_key, pack_rows, integer_divide
from swipebeat.llm.text import text_or_empty
from swipebeat.scratch import materialize

DEFAULT_NUM_COUNTERS = 4096
CHUNK_ROWS = 1 << 18


def find_exact_duplicates(
    documents: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return one row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the id of the row kept for this text. Other input columns are ignored.
    """
    digests = _materialize_digests(documents)
    joined = digests.join(
        broadcast(_aggregate_heavy_hitters(digests, num_counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent = joined.filter(isnull("group_size")).withColumns(
        {
            "group_size": count("*").over(digest_window),
            "winner": F.max(_dedup_sort_key()).over(digest_window),
        }
    )
    return infrequent.unionByName(joined.filter(isnotnull("group_size"))).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("winner.row_no") == col("row_no")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Deduplicate by text, preserving all input columns regardless of their names."""
    heavy_hitters = _aggregate_heavy_hitters(
        _materialize_digests(documents), num_counters
    )
    candidates = (
        pack_rows(documents, digest=_text_digest())
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter(
            isnull("group_size") | col("row.doc_id").eqNullSafe(col("winner.doc_id"))
        )
    )
    return first_row_per_key(candidates, ["digest"], desc("row.doc_id")).select("row.*")


def misra_gries(
    df: DataFrame, key: str, num_counters: int, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return at most ``num_counters`` values of ``key``, each with an ``estimate`` of its count.

    Estimates never overcount, and undercount by at most ``row_count / (num_counters + 1)``, so
    every value more frequent than that is included. Each chunk of a partition is summarised
    independently and the summaries are merged, which preserves the error bound (Agarwal et al.,
    "Mergeable Summaries", 2012).
    """
    chunk_id = integer_divide(monotonically_increasing_id(), chunk_rows)
    grouped = df.select(key, chunk_id.alias("chunk")).groupBy("chunk", key)
    summaries = _decrement_counters(
        grouped.agg(count("*").alias("estimate")), num_counters
    )
    merged = summaries.groupBy(key).agg(F.sum("estimate").alias("estimate"))
    # The limit puts the top counts in a single partition, so they form one final chunk.
    top_counts = merged.orderBy(desc("estimate")).limit(num_counters + 1)
    return _decrement_counters(
        top_counts.withColumn("chunk", spark_partition_id()), num_counters
    ).drop("chunk")


def _decrement_counters(counts: DataFrame, num_counters: int) -> DataFrame:
    """Decrement all counts in each chunk equally until at most ``num_counters`` remain positive."""
    chunk_window = Window.partitionBy("chunk")
    rank = row_number().over(chunk_window.orderBy(desc("estimate")))
    decrement = F.max(
        when(col("place") > num_counters, col("estimate")).otherwise(0)
    ).over(chunk_window)
    return (
        counts.withColumn("place", rank)
        .filter(col("place") <= num_counters + 1)
        .withColumn("estimate", col("estimate") - decrement)
        .filter("estimate > 0")
        .drop("place")
    )


def _aggregate_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Compute the exact ``group_size`` and ``winner`` for up to ``num_counters`` heavy hitters."""
    candidates = misra_gries(digests, "digest", num_counters)
    return materialize(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(count("*").alias("group_size"), F.max(_dedup_sort_key()).alias("winner"))
        .filter(col("group_size") > max(1, digests.count() // (num_counters + 1)))
    )


def _materialize_digests(documents: DataFrame) -> DataFrame:
    row_no = monotonically_increasing_id().alias("row_no")
    return materialize(
        documents.select("doc_id", _text_digest().alias("digest"), row_no)
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _dedup_sort_key() -> Column:
    return struct("doc_id", "row_no")
