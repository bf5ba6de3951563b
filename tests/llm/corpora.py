"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import physical_plan

SYLLABLES = "ba ne ri so tu la me di ko fa pé zu".split()
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 2, 3, 3, 4))))


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    sentences = []
    for start in range(0, num_words, 10):
        sentence = " ".join(word(rng) for _ in range(min(10, num_words - start)))
        sentences.append(sentence.capitalize() + (".\n" if start % 30 == 20 else ". "))
    return "".join(sentences).strip()


def edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return edge-case documents.

    Covers nulls in every column, empty and long texts, unusual characters, and duplicate rows
    and IDs.
    """
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 40)
    shared_text = generate_text(rng, 25)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r ", "a"),
        (4, "One", "b"),
        (5, "ÉA two words here \x1c \x00 \U0001f600\U0001f600", "é"),
        (6, duplicate_text, "a"),
        (6, duplicate_text, "a"),
        (7, generate_text(rng, 30), "b"),
        (7, generate_text(rng, 35), None),
        (None, shared_text, "b"),
        (None, generate_text(rng, 20), None),
        (8, shared_text, "\U0001f600"),
        (-9, generate_text(rng, long_text_words), "￿"),
        (2**63 - 1, "x" * (4 * long_text_words), "a"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns for ``names``, common temporary column names and names needing quotes."""
    default_names = (
        "row",
        "row_key",
        "row_no",
        "place",
        "salt",
        "count",
        "piece",
        "a.b",
        "odd name",
    )
    return df.withColumns({name: lit("extra") for name in (*default_names, *names)})


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(df)))
