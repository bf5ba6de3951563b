"""Deterministic, size-limited document sampling for classifier training."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from swipebeat.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of rows and bytes of text per class in a training sample."""

    rows: int
    text_bytes: int


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    classes: Sequence[int],
    limits: SampleLimits,
) -> DataFrame:
    """Sample untruncated texts per class as ``text, label, draw``, materialized in shared storage.

    ``labels`` must have ``doc_id`` and ``label``. Null labels, labels outside ``classes``, null ids
    and ids with no matching document are skipped. Null text is treated as empty. Rows are
    deduplicated on text and label, and ``draw`` is a hash of the text. Sampling is hash-based, so
    the result does not depend on partitioning, and only the selected texts are shuffled.
    """

    def limit_per_class(df: DataFrame, order_by: Column) -> DataFrame:
        parts = [
            df.filter(col("label") == c).orderBy(order_by).limit(limits.rows)
            for c in classes
        ]
        return reduce(DataFrame.union, parts)

    valid_labels = (
        labels.filter(col("label").isin(*classes))
        .select("doc_id", col("label").cast("int"))
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = limit_per_class(materialize(valid_labels), xxhash64("doc_id"))
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    candidates = materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= limits.text_bytes)
        .select("text", "label")
        .distinct()
        .withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
    within_limits = (
        limit_per_class(candidates.drop("text"), col("draw"))
        .withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= limits.text_bytes)
    )
    cutoffs = within_limits.groupBy("label").agg(F.max("draw")).collect()
    filters = [
        (col("label") == label) & (col("draw") <= cutoff) for label, cutoff in cutoffs
    ]
    return candidates.filter(reduce(Column.__or__, filters, lit(False))).drop("size")
