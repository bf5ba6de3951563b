"""Column and projection helpers."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, transform


def quoted(name: str) -> Column:
    """Return the column ``name``, escaped so that it may contain dots, colons or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns that are keys of ``column_mapping`` and rename them to its values."""
    return df.select([quoted(old).alias(new) for old, new in column_mapping.items()])


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are expensive to compute, evaluating each once per row.

    Catalyst inlines a projected expression into every filter that it pushes down, so a parser
    would run again for each predicate on its result. A generator blocks this predicate pushdown.
    """
    struct_column = struct(*(column.alias(name) for name, column in columns.items()))
    parsed_df = df.select("*", struct_column.alias("_parsed"))
    return parsed_df.select("*", inline(array("_parsed"))).drop("_parsed")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reuse it."""
    return transform(array(value), lambda x: func(x))[0]


def isin_large(name: str, values: Sequence[str | int]) -> Column:
    """Build an ``isin`` filter for thousands of values in one JVM call, not several per value."""
    literals = [
        f"string(x'{v.encode().hex()}')" if isinstance(v, str) else f"{v:d}"
        for v in values
    ]
    return expr(f"`{name}` IN ({', '.join(literals)})") if literals else lit(False)


def create_literal_df(
    spark: SparkSession, column_names: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame of literals, such as fixed report rows, without Python workers."""
    structs = [
        struct(
            *(
                lit(value).alias(name)
                for name, value in zip(column_names, row, strict=True)
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
