"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage processes the full
output of the previous stage, and its result is materialized as Parquet.

Null and empty texts are treated as identical until source mixing, which drops texts with no words.
Repeated rows are deduplicated like any other duplicates, null ids and sources are preserved, and
texts are never truncated. Extra columns, regardless of name, are passed through to the last stage.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from swipebeat.llm.bpe import round_trip
from swipebeat.llm.exact_dedup import drop_exact_duplicates
from swipebeat.llm.queries import (
    read_corpus_table,
    load_corpus_tokenizer,
    train_corpus_toxicity_model,
    build_weighted_mix,
)
from swipebeat.llm.simhash import drop_near_duplicates
from swipebeat.llm.text import text_or_empty
from swipebeat.llm.toxicity import drop_toxic
from swipebeat.scratch import materialize
from swipebeat.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero, one or two times."""
    return build_weighted_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids; ``restores_text`` flags a lossless round trip."""
    return round_trip(docs, load_corpus_tokenizer()).select(
        "doc_id",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_or_empty()).alias("restores_text"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
