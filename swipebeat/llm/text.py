"""Column expressions for document text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count, regexp_extract_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace into an array of non-empty words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, as tokenized by ``words``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")
