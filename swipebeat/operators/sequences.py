"""Skew-tolerant lag and lead lookups, for data where one key may hold a large share of the rows.

A window partitioned by key sorts all rows of a hot key in one task. Instead, hot keys are split
into slices, such as days, and every row is shuffled once, by key and slice. Each slice is also
aggregated to one summary row of its boundary values. Only the summaries are combined across slices,
then joined back without reshuffling the rows. The results are identical to a plain window's.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    isnull,
    size,
    sort_array,
    struct,
    when,
)

from swipebeat.operators.columns import isin_large
from swipebeat.operators.ranking import top_n_per_group

# Keys with fewer rows are not worth splitting, regardless of their share of the data.
MIN_HOT_KEY_ROWS = 50


@dataclass(frozen=True)
class NearestValues:
    """A lookup of the ``count`` nearest non-null values before a row, or after it if ``ahead``."""

    value: Column
    count: int = 1
    ahead: bool = False


def with_nearest_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Sequence[Column],
    lookups: Mapping[str, NearestValues],
) -> DataFrame:
    """Add an array column per lookup, nearest value first. Values may be any number of rows away.

    ``df`` is read more than once, so it should be materialized. ``order_by`` must have no ties within
    a key. ``slices`` must be non-null expressions, coarse to fine, that never decrease in that order.
    """
    hot_keys = find_hot_keys(df, keys[0])
    is_hot_key = isin_large(keys[0], hot_keys)
    slice_cols = {
        f"_slice{level}": when(is_hot_key, expr)
        for level, expr in enumerate(slices)
        if hot_keys
    }
    sliced_df = df.withColumns(slice_cols)
    # Without this repartition, input already partitioned by key would keep its skewed partitioning.
    repartitioned = sliced_df.repartition(*keys, *slice_cols)
    result = _add_nearest_values(
        repartitioned,
        sliced_df.filter(is_hot_key),
        keys,
        list(slice_cols),
        order_by,
        lookups,
    )
    return result.select(*df.columns, *lookups)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the ``key`` values that fill over half a shuffle partition (at most two per partition)."""
    max_hot_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.rollup(key).count().orderBy(desc("count")).limit(max_hot_keys + 1).collect()
    )
    threshold = max([MIN_HOT_KEY_ROWS, *(count / max_hot_keys for _, count in counts)])
    return [value for value, count in counts if value is not None and count > threshold]


def _add_nearest_values(
    df: DataFrame,
    hot_df: DataFrame,
    keys: Sequence[str],
    slice_cols: Sequence[str],
    order_by: Sequence[str],
    lookups: Mapping[str, NearestValues],
) -> DataFrame:
    """Evaluate the lookups within each slice, then extend them across slices for rows in ``hot_df``."""
    partition_by = [*keys, *slice_cols]
    df = df.withColumns({name: lookup.value for name, lookup in lookups.items()})
    df = df.withColumns(
        {
            name: _nearest_non_null(name, partition_by, order_by, lookup)
            for name, lookup in lookups.items()
        }
    )
    for name, lookup in lookups.items() if slice_cols else ():
        boundaries = _slice_boundary_values(hot_df, partition_by, order_by, lookup)
        boundary_lookups = {
            "_ends": replace(lookup, value=when(size("_end") > 0, col("_end")))
        }
        neighbours = _add_nearest_values(
            boundaries,
            boundaries,
            keys,
            slice_cols[:-1],
            slice_cols[-1:],
            boundary_lookups,
        )
        cross_slice_df = neighbours.select(*partition_by, col("_ends").alias("_beyond"))
        extended = F.slice(concat(name, flatten("_beyond")), 1, lookup.count)
        df = df.join(cross_slice_df, partition_by, "left").withColumn(
            name, coalesce(extended, name)
        )
        df = df.drop("_beyond")
    return df


def _nearest_non_null(
    value_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    lookup: NearestValues,
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    func_name = "lead" if lookup.ahead else "lag"
    offset_exprs = [
        F.expr(f"{func_name}({value_col}, {n + 1}) IGNORE NULLS")
        for n in range(lookup.count)
    ]
    return array_compact(array(*(expr.over(window) for expr in offset_exprs)))


def _slice_boundary_values(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    lookup: NearestValues,
) -> DataFrame:
    """Return one row per slice, with its last non-null values (first if ``ahead``) as ``_end``."""
    sort_direction = asc if lookup.ahead else desc
    values_df = df.select(*partition_by, *order_by, lookup.value.alias("_value"))
    nearest_first = [isnull("_value"), *map(sort_direction, order_by)]
    boundary_rows = top_n_per_group(
        values_df, partition_by, nearest_first, lookup.count, "_place"
    )
    sorted_values = sort_array(collect_list(struct("_place", "_value")))["_value"]
    return boundary_rows.groupBy(*partition_by).agg(
        array_compact(sorted_values).alias("_end")
    )
