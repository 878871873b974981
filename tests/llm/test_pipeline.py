from pyspark.sql import functions as F

import corpus_pipeline
from causebridge.llm.storage import materialize
from causebridge.llm.tokenization import decode_ids
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, pieces):
    clean_rows = [(n, generate_text(n), "aa", "web") for n in range(20, 30)]
    duplicate_rows = [
        (40, generate_text(20), "aa", "web"),
        (41, generate_text(21) + " again", "aa", "web"),
    ]
    docs_df = documents(
        spark,
        make_edge_case_rows()
        + clean_rows
        + duplicate_rows
        + [(42, generate_text(42).upper(), "aa", "web")],
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(spark, [docs_df, *results.values()][-1], "unused")
        )
    *intermediate_dfs, encoded_df = results.values()
    quality_filtered, exact_deduped, near_deduped, mixed = (
        collect_multiset(df, "doc_id", "text") for df in intermediate_dfs
    )

    assert all(df.columns == docs_df.columns for df in intermediate_dfs)
    assert {doc_id for doc_id, _ in quality_filtered} == {
        4,
        None,
        5,
        *range(20, 30),
        40,
        41,
    }
    assert (quality_filtered - exact_deduped).keys() == {
        (4, generate_text(4)),
        (None, generate_text(4)),
        (20, generate_text(20)),
    }
    assert (exact_deduped - near_deduped).keys() == {duplicate_rows[1][:2]}
    assert mixed.keys() == near_deduped.keys()
    assert max(mixed.values()) == 2
    assert (
        collect_multiset(encoded_df, "doc_id", decode_ids(F.col("ids"), pieces))
        == mixed
    )


def test_empty_corpus_passes_through_all_stages(spark, folder_with, pieces):
    result_df = corpus_pipeline.run(spark, folder_with([]))
    assert (result_df.columns, result_df.count()) == (["doc_id", "ids", "n_tokens"], 0)
