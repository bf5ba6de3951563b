"""Queries that run each operator with production settings on ``<name>.parquet`` corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from swipebeat.llm.bpe import ByteBpe, round_trip, resolve_tokenizer_path
from swipebeat.llm.exact_dedup import find_exact_duplicates
from swipebeat.llm.language_model import LanguageModel
from swipebeat.llm.mixing import SourceMix, cyclic_weights
from swipebeat.llm.ordinal_quality import OrdinalModel, grade_quality
from swipebeat.llm.quality_rules import evaluate_quality
from swipebeat.llm.sharding import assign_shards, make_shard_names
from swipebeat.llm.simhash import find_near_duplicates
from swipebeat.llm.toxicity import REJECT_THRESHOLD, ToxicityModel, score_toxicity

SOURCE_WEIGHTS = (3, 1, 2)
NUM_SHARDS = 256
TOKENIZER_FILENAME = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag rows in the holdout fold, one of ``num_folds``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, holding out a quarter of them."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out(4))
    return ToxicityModel.fit(read_corpus_table(spark, data_dir), labels)


def build_weighted_mix(documents: DataFrame) -> SourceMix:
    """Build a mix with 1.5x the words of ``documents``, cycling source weights through 3, 1, 2."""
    return SourceMix(documents, cyclic_weights(SOURCE_WEIGHTS))


def load_corpus_tokenizer() -> ByteBpe:
    """Load the byte-level BPE tokenizer (vocabulary size 50,257) from ``TOKENIZER_DIR``."""
    return ByteBpe.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Combine both labels into a grade: 0 = low quality, 1 = good but toxic, 2 = good, non-toxic."""
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    return labels.select("doc_id", grade.alias("grade"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text signals, quality probability and filtering decision."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir))
    return evaluated.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality_probability"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read_corpus_table(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def source_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    return build_weighted_mix(read_corpus_table(spark, data_dir)).taken()


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with their lookup table slot and assigned shard."""
    return assign_shards(
        read_corpus_table(spark, data_dir), make_shard_names(NUM_SHARDS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir), train_corpus_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(4), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    model = LanguageModel.fit(documents.filter(~held_out(7)))
    return model.score(documents).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, marking it kept if a grade above 0 is more likely."""
    documents = read_corpus_table(spark, data_dir)
    ratings = labels_to_grades(
        read_corpus_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    graded = grade_quality(documents, OrdinalModel.fit(documents, ratings, grades=3))
    return graded.select(
        "doc_id", "expected_grade", "tail_probability", "kept", held_out(4)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest, duplicate group size and the id kept for its group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return round_trip(
        read_corpus_table(spark, data_dir), load_corpus_tokenizer()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
