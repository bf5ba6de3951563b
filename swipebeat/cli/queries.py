"""Commands that run the named queries in ``swipebeat.plans``."""

import inspect

from pyspark.sql import SparkSession

from swipebeat.plans.catalog import named_queries


def list_queries() -> None:
    """Print the name and description of each query."""
    for name, query_fn in sorted(named_queries().items()):
        print(f"{name:30} {inspect.getdoc(query_fn)}")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query and write it to a new Parquet directory, or print its first rows."""
    queries = named_queries()
    if name not in queries:
        raise SystemExit(f"there is no query called {name!r}; see list-queries")
    result_df = queries[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


COMMANDS = [list_queries, query]
