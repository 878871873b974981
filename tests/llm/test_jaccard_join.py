import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from causebridge.llm import queries, signature_tree
from causebridge.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_counts,
    near_duplicate_groups,
    similar_pairs,
)
from causebridge.llm.shingles import (
    PREFIX_MARGIN_DIVISOR,
    select_prefix,
    build_shingle_sets,
)
from causebridge.llm.signature_tree import build_tree, find_links, build_leaves
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_sql,
    table,
    words,
)

SETS = st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25)
TINY_BLOCKS = SimilarityConfig(block_texts=5)


def shingles(text: str) -> set[tuple]:
    tokens = words(text, lower=True)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def meets_jaccard_threshold(a: set, b: set, threshold_pct: int = 80) -> bool:
    return 100 * len(a & b) >= threshold_pct * len(a | b) > 0


def make_tree(sets):
    return build_tree(
        build_leaves([np.array(sorted(s)) for s in sets], range(len(sets)))
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Return edited copies around the threshold, a transitive chain and texts sharing a passage."""
    rng, texts = random.Random(1), []
    for seed in range(3):
        for _ in range(25):
            tokens = words(generate_text(seed, 110))
            for _ in range(rng.randint(0, 3)):
                tokens[rng.randrange(0, len(tokens), 6)] = f"edit{rng.randrange(2)}"
            texts.append(" ".join(tokens[: rng.randint(95, 110)]))
    chain_tokens = words(generate_text(9, 400))
    texts += [" ".join(chain_tokens[start : start + 94]) for start in range(0, 300, 10)]
    texts += [f"{generate_text(20 + n, 30)} {generate_text(10, 60)}" for n in range(20)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=200, deadline=None)
@given(SETS, st.sampled_from([50, 80, 100]))
def test_find_links_matches_brute_force(sets, threshold_pct):
    tree = make_tree(sets)
    actual = sorted(
        tuple(sorted(link))
        for link in find_links(tree, tree, threshold_pct, spanning=False)
    )
    pairs = combinations(range(len(sets)), 2)
    assert actual == [
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(sets[a], sets[b], threshold_pct)
    ]


@settings(max_examples=200, deadline=None)
@given(SETS, st.lists(st.integers(0, 3), min_size=7, max_size=7))
def test_similar_sets_share_a_prefix_token_under_any_ordering(sets, frequencies):
    prefixes = [
        set(select_prefix(np.array(sorted(s)), np.array(frequencies), 80)) for s in sets
    ]
    for (a, prefix_a), (b, prefix_b) in combinations(zip(sets, prefixes), 2):
        assert prefix_a & prefix_b or not meets_jaccard_threshold(a, b)


@given(st.integers(1, 400), st.integers(0, 100), st.integers(0, 100))
def test_prefix_overlap_exceeds_margin_when_unique_tokens_sort_first(
    n_shared, n_only_a, n_only_b
):
    a, b = (
        {*range(1000, 1000 + n_shared), *unique}
        for unique in (range(n_only_a), range(500, 500 + n_only_b))
    )
    if meets_jaccard_threshold(a, b):
        prefix_a, prefix_b = (
            set(select_prefix(np.array(sorted(s)), np.zeros(1), 80)) for s in (a, b)
        )
        assert (
            len(prefix_a & prefix_b)
            > -(-80 * min(len(a), len(b)) // 100) // PREFIX_MARGIN_DIVISOR
        )


def test_comparison_count_is_linear_for_near_duplicates_and_shared_passages():
    near_duplicates = [{*range(100), 1000 + n} for n in range(512)]
    partial_overlaps = [
        {*range(50), *range(1000 * n, 1000 * n + 50)} for n in range(1, 513)
    ]
    for sets, n_links in ((near_duplicates, 511), (partial_overlaps, 0)):
        tree = make_tree(sets)
        with patch.object(
            signature_tree, "may_link", wraps=signature_tree.may_link
        ) as may_link_spy:
            assert len(list(find_links(tree, tree, 80, spanning=True))) == n_links
        assert may_link_spy.call_count <= 5 * n_links + 1


def test_hashed_shingles_preserve_intersection_sizes():
    texts = [
        "",
        "a",
        "A  b",
        "a b",
        "a b c d",
        "a b c d e",
        "a a a a a a a",
        "É",
        "é",
        generate_text(1),
    ]
    hashed_sets = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(pa.array(["skipped", *texts])[1:], 5)
    ]
    exact_sets = [shingles(text) for text in texts]
    for hashed, exact in zip(hashed_sets, exact_sets):
        assert [len(hashed & other) for other in hashed_sets] == [
            len(exact & other) for other in exact_sets
        ]


def test_groups_match_reference_sql_with_small_blocks(spark, hot_keys):
    groups_df = near_duplicate_groups(
        documents(spark, make_near_duplicate_rows()), TINY_BLOCKS
    )
    expected = run_reference_sql("jaccard_join", table(make_near_duplicate_rows()))
    components = Counter(row[:3] for row in expected.elements())
    assert (
        collect_multiset(groups_df, "doc_id", "n_shingles", "component_id")
        == components
    )
    assert 20 < len({component for _, _, component in components}) < 60
    with_counts_df = near_duplicate_groups(
        documents(spark, make_near_duplicate_rows()), TINY_BLOCKS, count_links=True
    )
    assert (
        collect_multiset(
            with_counts_df, "doc_id", "n_shingles", "component_id", "n_links"
        )
        == expected
    )


def test_similar_pairs_returns_all_links_between_distinct_texts(spark):
    min_id_by_text = {
        text: doc_id for doc_id, text in reversed(make_near_duplicate_rows())
    }
    sets = sorted((doc_id, shingles(text)) for text, doc_id in min_id_by_text.items())
    expected = Counter(
        (a, b)
        for (a, x), (b, y) in combinations(sets, 2)
        if meets_jaccard_threshold(x, y)
    )
    assert (
        collect_multiset(
            similar_pairs(
                documents(spark, make_near_duplicate_rows()),
                SimilarityConfig(block_texts=12),
            )
        )
        == expected
    )


def test_link_counts_include_exact_duplicates_and_use_min_id_per_text(spark):
    rows = [(doc_id + 100, text) for doc_id, text in make_near_duplicate_rows()] + [
        row[:2] for row in make_edge_case_rows()
    ]
    sets = [shingles(text) for _, text in rows]
    expected = Counter()
    for (doc_id, text), shingle_set in zip(rows, sets):
        if shingle_set:
            text_id = min(
                other_id
                for other_id, other_text in rows
                if other_text == text and other_id is not None
            )
            expected[
                doc_id,
                text_id,
                sum(meets_jaccard_threshold(shingle_set, other) for other in sets) - 1,
            ] += 1
        else:
            expected[doc_id, doc_id, 0] += 1
    assert collect_multiset(link_counts(documents(spark, rows))) == expected


def test_links_are_counted_once_across_blocks(spark):
    sets = [(doc_id, shingles(text)) for doc_id, text in make_near_duplicate_rows()]
    expected = Counter(
        (n, sum(meets_jaccard_threshold(shingle_set, other) for _, other in sets) - 1)
        for n, shingle_set in sets
    )
    groups_df = near_duplicate_groups(
        documents(spark, make_near_duplicate_rows()), TINY_BLOCKS, count_links=True
    )
    assert collect_multiset(groups_df, "doc_id", "n_links") == expected


def test_handles_edge_cases_and_threshold_boundary(spark, folder_with):
    tokens = [f"w{n}" for n in range(104)]
    boundary_rows = [
        (20, " ".join(tokens)),
        (21, " ".join(tokens[:84])),
        (22, " ".join(tokens[21:])),
    ]
    rows = make_edge_case_rows() + boundary_rows
    groups = collect_multiset(queries.jaccard_join(spark, folder_with(rows)))
    assert groups == run_reference_sql("jaccard_join", table(rows))
    assert {(21, 80, 20, 1), (22, 79, 22, 0), (2, 0, 2, 0)} <= groups.keys()


def test_matches_reference_sql_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = run_reference_sql(
        "jaccard_join", pq.read_table(data_dir / "documents.parquet")
    )
    assert collect_multiset(queries.jaccard_join(spark, str(data_dir))) == expected


def test_drop_near_duplicates_keeps_one_full_row_per_group_and_all_blank_rows(spark):
    rows = [
        (3, generate_text(1)),
        (3, generate_text(1)),
        (9, generate_text(1) + " more"),
        (None, generate_text(2)),
        (5,),
        (5,),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id", "row") == {
        (3, "row"): 1,
        (None, "row"): 1,
        (5, "row"): 2,
    }
