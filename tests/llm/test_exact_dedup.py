import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from causebridge.llm import queries
from causebridge.llm.exact_dedup import (
    build_index,
    drop_duplicates,
    extend_index,
    find_duplicates,
)
from causebridge.llm.perfect_hash import digests_to_keys, build_levels, lookup_slots
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    run_reference_sql,
    table,
)


@pytest.mark.parametrize("count", [1, 2, 7, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = digests_to_keys(
        b"".join(hashlib.sha256(b"%d" % n).digest() for n in range(count))
    )
    levels = build_levels(keys)
    assert sorted(lookup_slots(levels, keys)) == list(range(count))
    assert 8 * sum(map(len, levels)) < 3.5 * count + 64
    assert set(lookup_slots(levels, ~keys)) <= set(range(count))


def test_digests_that_differ_in_one_bit_get_different_slots():
    keys = digests_to_keys(np.packbits(np.eye(256, dtype=bool)).tobytes())
    assert sorted(lookup_slots(build_levels(keys), keys)) == list(range(256))


def test_keeps_max_id_with_edge_cases_and_skewed_text(spark, folder_with, hot_keys):
    rows = make_edge_case_rows() + [
        (n, "hot" if n % 3 else f"{n % 7}") for n in range(-60, 60)
    ]
    assert collect_multiset(
        queries.exact_dedup(spark, folder_with(rows))
    ) == run_reference_sql("exact_dedup", table(rows))


def test_deduplicates_against_saved_index_and_within_batch(spark, tmp_path):
    history = [(n, f"old {n}") for n in range(600)] + [(None, "no id")]
    build_index(documents(spark, history)).write.parquet(
        path := str(tmp_path / "index")
    )
    batch = [(900, "old 5"), (7, "old 7"), (901, "no id")]
    batch += [(1000 + n, f"new {n // 2}") for n in range(600)]
    index_df = spark.read.parquet(path)
    result_df = find_duplicates(documents(spark, batch), index_df, shard_digests=2)
    assert set(
        collect_multiset(result_df, "doc_id", "keep_id", "kept", "in_history")
    ) == {
        (900, 5, False, True),
        (7, 7, True, True),
        (901, None, False, True),
        *((doc_id, doc_id | 1, doc_id % 2 == 1, False) for doc_id in range(1000, 1600)),
    }


@pytest.mark.parametrize(("old", "new"), [(600, 900), (0, 5), (5, 0)])
def test_extend_index_preserves_existing_keep_ids_and_adds_new_texts(spark, old, new):
    history = [(n or None, f"text {n}") for n in range(old)]
    batch = [(1000 + n, f"text {n // 2}") for n in range(2 * new)]
    index_df = extend_index(
        build_index(documents(spark, history)), documents(spark, batch), 3
    )
    next_batch = [(5000 + n, f"text {n}") for n in range(max(old, new) + 1)]
    keep_ids = {text: doc_id for doc_id, text in next_batch + batch + history}
    result_df = find_duplicates(documents(spark, next_batch), index_df)
    assert set(collect_multiset(result_df, "doc_id", "keep_id")) == {
        (n, keep_ids[text]) for n, text in next_batch
    }


def test_drop_duplicates_preserves_columns_and_breaks_ties_deterministically(spark):
    rows = [
        (1, "a", "aa"),
        (2, "a", "cc"),
        (2, "a", "bb"),
        (3, None),
        (3, ""),
        (None, "b"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(
        collect_multiset(deduped_df, "doc_id", "text", "lang", F.col("`a.b`"))
    ) == {
        (2, "a", "bb", "a.b"),
        (3, "", None, "a.b"),
        (None, "b", None, "a.b"),
    }
