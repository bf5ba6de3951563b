"""Mix sources to target weights using a low-discrepancy schedule, without Python UDFs.

The mix is a sequence of slots, each holding one fixed-size block of words from one source. Slot
``j`` is assigned to the source whose cumulative weight interval contains the ``j``-th golden-ratio
point, so any contiguous range of the mix approximates the target proportions. Each source's
documents are reshuffled every epoch, concatenated and split into blocks, which fill that source's
slots in order.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from swipebeat.llm.rows import (
    fetch_rows,
    join_salted,
    integer_divide,
    row_key,
    salt_column,
    collect_salts,
    with_exclusive_prefix_sum,
)
from swipebeat.llm.text import text_or_empty, word_count
from swipebeat.scratch import materialize

GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixPolicy:
    """Mixing configuration. ``budget`` is the mix size as a multiple of the corpus word count.

    No source is read more than ``max_epochs`` times; any shortfall is redistributed among the other
    sources by weight. If all sources are exhausted, the mix is smaller than its budget.
    """

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(
                "budget must not be negative; max_epochs and block_words start at 1"
            )


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return lit([float(weight) for weight in weights])[col("source_no") % len(weights)]


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Column:
    """Look up weights by source name, using ``default_weight`` for unlisted and null sources."""
    map_args = [
        lit(item) for name, weight in weights.items() for item in (name, float(weight))
    ]
    return coalesce(
        try_element_at(create_map(*map_args), col("source")), lit(default_weight)
    )


class SourceMix:
    """A mix of ``documents``, weighted by ``source``.

    ``weight`` is an expression over a source's ``source``, ``source_no`` and ``source_size``.
    Sources with a null or non-positive weight are excluded.

    Null is treated as a separate source. A null or empty text has size 0 and is never sampled.
    Duplicate rows and rows with a null id count as separate documents, and a text longer than a
    block spans multiple blocks. The mix is deterministic for the same rows and policy, regardless
    of partitioning. Other columns do not affect the mix, and empty input produces an empty mix.
    """

    def __init__(
        self, documents: DataFrame, weight: Column, policy: MixPolicy = MixPolicy()
    ):
        self._documents, self._policy = documents, policy
        doc_sizes = documents.select(
            row_key("source", "text").alias("row_key"),
            struct("source").alias("origin"),
            word_count(text_or_empty()).alias("size"),
            monotonically_increasing_id().alias("row_no"),
        )
        doc_sizes = materialize(
            doc_sizes.select("*", salt_column(documents.sparkSession, col("row_no")))
        )
        self._sources = materialize(_compute_source_targets(doc_sizes, weight, policy))
        self._sized = join_salted(doc_sizes, self._sources, "origin")

    def schedule(self) -> DataFrame:
        """Return each zero-based ``slot`` with its ``source_no`` and that source's ``block`` index.

        The golden-ratio points are rounded to a lattice with one cell per slot. Every cell is
        visited exactly once, so each source gets exactly as many slots as it has blocks.
        """
        num_slots = self._sources.agg(F.sum("blocks")).first()[0] or 0
        bucket_width = math.isqrt(num_slots) + 1
        cell = (
            col("id").cast("decimal(19,0)")
            * find_golden_ratio_stride(num_slots)
            % max(num_slots, 1)
        )
        points = self._sources.sparkSession.range(num_slots).select(
            col("id").alias("slot"), cell.cast("long").alias("cell")
        )
        first_cell = col("first_cell")
        last_cell = col("first_cell") + col("blocks") - 1
        cell_bucket = explode(
            sequence(
                integer_divide(first_cell, bucket_width),
                integer_divide(last_cell, bucket_width),
            )
        )
        source_ranges = self._sources.filter("blocks > 0").withColumn(
            "tile", cell_bucket
        )
        assignments = (
            points.withColumn("tile", integer_divide("cell", bucket_width))
            .join(source_ranges, "tile")
            .filter(col("cell").between(first_cell, last_cell))
            .select("slot", "source_no")
        )
        slot_bucket = integer_divide("slot", bucket_width)
        ranked = with_exclusive_prefix_sum(
            assignments, ["source_no"], slot_bucket, ["slot"], lit(1)
        )
        return ranked.withColumnRenamed("before", "block")

    def spans(self) -> DataFrame:
        """Return the mix as spans: ``slot, position, source, doc_id, epoch, first_word, n_words``.

        Each row places ``n_words`` of a document, starting at ``first_word``, at ``position`` in a
        slot. All slots are full except each source's last, which is truncated at the source's
        target, rounded to a whole word.
        """
        columns = [
            "slot",
            "position",
            "source",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
        ]
        return self._spans().withColumn("doc_id", col("row_key.id")).select(columns)

    def taken(self) -> DataFrame:
        """Return per-document usage: ``doc_id, size, source_size, target, taken, source, first_slot``."""
        usage = (
            self._spans()
            .groupBy("row_no")
            .agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
        )
        return self._sized.join(usage, "row_no", "left").select(
            col("row_key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            "first_slot",
        )

    def documents(self, slot_column: str | None = None) -> DataFrame:
        """Return each full input row once per epoch in which at least half its words are sampled.

        Only a source's final document can be partially sampled. If ``slot_column`` is set, a column
        of that name is added with the slot in which each copy starts.
        """
        copies = (
            self._spans()
            .groupBy("row_no", "row_key", "epoch", "size")
            .agg(F.sum("n_words").alias("taken"), F.min("slot").alias("slot"))
            .filter("2 * taken >= size")
        )
        rows = fetch_rows(self._documents, row_key("source", "text"), copies)
        if slot_column:
            rows = rows.withColumn(
                "row", col("row").withField(slot_column, col("slot"))
            )
        return rows.select("row.*")

    def _spans(self) -> DataFrame:
        block_words = self._policy.block_words
        epochs = sequence(lit(0), integer_divide(col("quota") - 1, col("source_size")))
        copies = (
            self._sized.filter("size > 0 AND quota > 0")
            .withColumn("epoch", explode(epochs))
            .withColumn("draw", xxhash64(lit(self._policy.seed), "epoch", "row_key"))
        )
        bucket = pmod("draw", ceil(sqrt("source_rows")))
        with_offsets = with_exclusive_prefix_sum(
            copies, ["source_no", "epoch"], bucket, ["draw", "row_no"], col("size")
        )
        doc_start = col("epoch") * col("source_size") + col("before")
        doc_end = least(doc_start + col("size"), "quota")
        overlapping_blocks = sequence(
            integer_divide(doc_start, block_words),
            integer_divide(doc_end - 1, block_words),
        )
        block_start = col("block") * block_words
        span_start = greatest(doc_start, block_start)
        spans = (
            with_offsets.filter(doc_start < col("quota"))
            .withColumn("block", explode(overlapping_blocks))
            .withColumns(
                {
                    "position": span_start - block_start,
                    "first_word": span_start - doc_start,
                    "n_words": least(doc_end, block_start + block_words) - span_start,
                }
            )
        )
        return spans.join(self.schedule(), ["source_no", "block"])


def find_golden_ratio_stride(num_cells: int) -> int:
    """Find a stride near ``num_cells / phi`` that is coprime to it, so every cell is visited.

    Among nearby strides, pick the one whose continued fraction has the smallest sum of terms, which
    bounds the discrepancy of any contiguous range of points.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, num_cells
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(num_cells * GOLDEN_FRACTION)
    candidates = [
        stride
        for stride in range(max(1, ideal_stride - 64), ideal_stride + 65)
        if math.gcd(stride, num_cells) == 1
    ]
    return min(
        candidates,
        key=lambda stride: (
            sum_continued_fraction_terms(stride),
            abs(stride - ideal_stride),
        ),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, policy: MixPolicy
) -> DataFrame:
    """Return one row per source with its ``target`` and its cell range in the cumulative weights.

    The unpartitioned windows run only over the per-source rows, never over documents.
    """
    global_window = Window.partitionBy()
    name_window = Window.orderBy(asc_nulls_last("source"))
    sources = (
        doc_sizes.groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            count("*").alias("source_rows"),
            collect_salts(),
        )
        .withColumn("source", col("origin.source"))
        .withColumn("source_no", row_number().over(name_window) - 1)
        .withColumn("weight", when(weight > 0, weight).otherwise(0).cast("double"))
    )
    cap = when(col("weight") > 0, policy.max_epochs * col("source_size")).otherwise(0)
    # Water-filling: sources saturate in order of cap / weight. Assuming all earlier sources are
    # saturated gives a candidate level (words per unit weight) for the rest; the maximum is correct.
    saturation_level = try_divide(cap, col("weight"))
    preceding_caps = (
        F.sum(cap).over(Window.orderBy(saturation_level, "source_no")) - cap
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(saturation_level.desc(), desc("source_no"))
    )
    budget = policy.budget * F.sum("source_size").over(global_window)
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        sources.withColumn(
            "level", try_divide(budget - preceding_caps, remaining_weight)
        )
        .withColumn("target", least(cap.cast("double"), level * col("weight")))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks",
            integer_divide(col("quota") + policy.block_words - 1, policy.block_words),
        )
        .withColumn("first_cell", F.sum("blocks").over(name_window) - col("blocks"))
    )
