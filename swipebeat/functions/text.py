"""Tokenization and stop word removal for short posts."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, regexp_extract_all


def tokenize(text: Column) -> Column:
    """Lowercase ``text`` and extract tokens of ASCII letters, digits and underscores."""
    return regexp_extract_all(lower(text), lit(r"\w+"), 0)


def remove_stop_words(words: Column) -> Column:
    """Remove Spark ML's default English stop words from ``words``, preserving duplicates."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return F.filter(words, lambda word: ~word.isin(stop_words))
