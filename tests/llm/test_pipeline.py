from collections import Counter

import pytest

import corpus_pipeline
from swipebeat.llm import queries
from swipebeat.llm.bpe import decode_tokens
from swipebeat.llm.simhash import find_near_duplicates
from swipebeat.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns


def run_stages_separately(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


@pytest.mark.parametrize("odd", [False, True])
def test_each_stage_processes_full_output_of_previous_stage(spark, medium_dir, odd):
    docs = queries.read_corpus_table(spark, medium_dir)
    if odd:
        docs = with_conflicting_columns(
            documents(spark, edge_case_rows(500)),
            "score",
            "digest",
            "size",
            "token_ids",
        )
    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = run_stages_separately(
        spark, docs, medium_dir
    )
    assert all(
        df.dtypes == raw.dtypes
        for df in (non_toxic, exact_deduped, near_deduped, mixed)
    )

    assert 0.8 * raw.count() < non_toxic.count() and set(
        collect_sorted_rows(non_toxic)
    ) <= set(collect_sorted_rows(raw))
    if not odd:
        toxic = queries.read_corpus_table(spark, medium_dir, "labels").filter(
            "toxic = 1"
        )
        assert non_toxic.join(toxic, "doc_id").count() < 0.15 * toxic.count()
    texts = sorted(row.text or "" for row in exact_deduped.collect())
    assert texts == sorted({row.text or "" for row in non_toxic.collect()})
    representatives = find_near_duplicates(exact_deduped).filter(
        "doc_id <=> component_id"
    )
    assert collect_sorted_rows(near_deduped, "doc_id") == collect_sorted_rows(
        representatives, "doc_id"
    )
    copies = Counter(collect_sorted_rows(mixed))
    assert (
        set(copies) <= set(collect_sorted_rows(near_deduped))
        and max(copies.values()) == 2
    )
    assert set(collect_sorted_rows(encoded, "restores_text")) == {(True,)}
    decoded = decode_tokens(encoded, queries.load_corpus_tokenizer())
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == collect_sorted_rows(
        mixed, "doc_id", "text"
    )


def test_empty_tables_produce_no_tokens(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_corpus_table(spark, small_dir, name).filter("false")
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
