import zlib
from collections import Counter
from math import comb
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from causebridge.llm import queries
from causebridge.llm.rows import with_copy_numbers
from causebridge.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    write_shards,
)
from tests.llm.support import (
    assert_no_python_udfs,
    collect_multiset,
    documents,
    make_edge_case_rows,
)


@pytest.mark.parametrize(
    "sizes", [[], [0, 0], [3], [5, 0, 17, 1], [4 * 10**10, 10**6, 7]]
)
def test_communication_matrix_has_exact_row_sums_and_balanced_column_sums(sizes):
    matrix = sample_communication_matrix(sizes, 8, seed=1)
    assert matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) <= 1
    assert (matrix >= 0).all()


def test_communication_matrix_follows_hypergeometric_distribution():
    draws = Counter(
        sample_communication_matrix([2, 6, 4], 2, seed)[1, 0] for seed in range(4000)
    )
    for count in range(7):
        expected = comb(6, count) * comb(6, 6 - count) / comb(12, 6)
        assert draws[count] / 4000 == pytest.approx(expected, abs=0.025)


def test_assigns_contiguous_slots_to_edge_case_rows(spark, folder_with):
    sharded_df = queries.sharding(spark, folder_with(make_edge_case_rows()))
    contents = [(row[0], (row[1] or "").encode()) for row in make_edge_case_rows()]
    assert collect_multiset(sharded_df, "doc_id", "size", "text_crc32") == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    assert collect_multiset(sharded_df, "slot", "shard") == Counter(
        divmod(n, 8) for n in range(len(contents))
    )
    assert_no_python_udfs(sharded_df)
    assert queries.sharding(spark, folder_with([])).count() == 0


def test_query_shards_documents_with_all_columns(spark, folder_with):
    with patch.object(
        queries, "assign_shards", wraps=assign_shards
    ) as assign_shards_spy:
        queries.sharding(spark, folder_with(make_edge_case_rows()))
    assert collect_multiset(assign_shards_spy.call_args.args[0]) == Counter(
        make_edge_case_rows()
    )


def test_shuffle_is_uncorrelated_with_input_order_and_depends_only_on_seed(spark):
    def get_assignments(num_partitions: int, seed: int) -> np.ndarray:
        sharded_df = assign_shards(spark.range(0, 6000, 1, num_partitions), 3, seed)
        return np.array(sorted(collect_multiset(sharded_df, "row.id", "shard", "slot")))

    baseline = get_assignments(1, seed=0)
    assert np.abs(np.corrcoef(baseline.T) - np.eye(3)).max() < 0.05
    assert (get_assignments(5, seed=0) == baseline).all()
    assert (get_assignments(1, seed=1)[:, 1] == baseline[:, 1]).mean() == pytest.approx(
        1 / 3, abs=0.03
    )


def test_copy_numbers_are_contiguous_for_heavily_duplicated_rows(spark):
    numbered_df = with_copy_numbers(
        spark.range(150_001).selectExpr("id div 150000 AS value")
    )
    summary_df = (
        numbered_df.distinct().groupBy("value").agg({"copy": "max", "*": "count"})
    )
    assert set(collect_multiset(summary_df, "value", "max(copy)", "count(1)")) == {
        (0, 149_999, 150_000),
        (1, 0, 1),
    }


def test_written_shards_contain_full_rows_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [(n, f"text {n}") for n in range(50)]),
        str(tmp_path / "out"),
        2,
    )
    shards = [pq.read_table(tmp_path / "out" / f"shard={shard}") for shard in (0, 1)]
    assert [shard["slot"].to_pylist() for shard in shards] == [list(range(25))] * 2
    rows = [row for shard in shards for row in shard["row"].to_pylist()]
    assert {row["text"] for row in rows} == {f"text {n}" for n in range(50)}
    assert {row["shard"] for row in rows} == {"shard"}
