from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from causebridge.llm import queries
from causebridge.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    build_mixed_blocks,
    get_mixed_documents,
    build_source_schedule,
)
from tests.llm.support import collect_multiset, documents, make_edge_case_rows, words


def corpus() -> list[tuple]:
    sources = ["hot", "hot", "hot", "small", None]
    return [(n, "w " * (n * 7 % 40), None, sources[n % 5]) for n in range(150)]


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 3)), max_size=6),
    st.integers(0, 500),
)
def test_capped_targets_match_iterative_redistribution(sources, total):
    sizes, weights = (
        {n: source[column] for n, source in enumerate(sources)} for column in (0, 1)
    )
    targets = dict.fromkeys(sizes, Fraction(0))
    excess = Fraction(total)
    while excess and (
        uncapped := [n for n in sizes if weights[n] and targets[n] < 2 * sizes[n]]
    ):
        for n in uncapped:
            share = (
                excess * weights[n] / sum(weights[source_id] for source_id in uncapped)
            )
            targets[n] = min(targets[n] + share, Fraction(2 * sizes[n]))
        excess = total - sum(targets.values())
    assert allocate_capped_targets(sizes, weights, Fraction(total), 2) == targets


@pytest.mark.parametrize("blocks", [[1], [0, 300, 0, 41, 170, 1], [64, 64]])
def test_schedule_follows_van_der_corput_sequence(spark, blocks):
    boundaries = list(accumulate(blocks))
    counts = Counter()
    expected = []
    bits = max(boundaries[-1] - 1, 1).bit_length()
    for point in (int(f"{step:0{bits}b}"[::-1], 2) for step in range(2**bits)):
        if (source := bisect_right(boundaries, point)) < len(blocks):
            expected.append((len(expected), source, counts[source]))
            counts[source] += 1
            assert (
                abs(counts[source] - len(expected) * blocks[source] / boundaries[-1])
                < 4
            )
    assert sorted(collect_multiset(build_source_schedule(spark, blocks))) == expected


def test_spans_fill_fixed_size_blocks_and_meet_source_targets(spark):
    mix = mix_sources(
        documents(spark, corpus()), {"hot": 1, "small": 5}, 1.0, block_words=16
    )
    offsets_by_slot = defaultdict(list)
    word_counts = Counter()
    for span in mix.spans.collect():
        offsets_by_slot[span.slot] += range(
            span.at, span.at + span.word_to - span.word_from
        )
        word_counts[span.doc_id] += span.word_to - span.word_from
    assert sorted(offsets_by_slot) == list(range(len(offsets_by_slot)))
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_slot.values()
    )
    assert sum(len(offsets) != 16 for offsets in offsets_by_slot.values()) <= 2

    rows = mix.documents.collect()
    assert all(row.taken == word_counts[row.doc_id] <= 2 * row.size for row in rows)
    total_words = sum(row.size for row in rows)
    small_target = 2 * sum(row.size for row in rows if row.source == "small")
    for source, target in {
        "small": small_target,
        "hot": total_words - small_target,
        None: 0,
    }.items():
        assert sum(row.taken for row in rows if row.source == source) == target


@pytest.mark.parametrize(
    "rows", [[], [*make_edge_case_rows(), (9, " a\n\nb\t c ", None, "web")]]
)
def test_full_epoch_blocks_contain_all_texts_and_preserve_whitespace(
    spark, rows, hot_keys
):
    docs_df = documents(spark, rows)
    mix = mix_sources(
        docs_df, lambda sources: dict.fromkeys(sources, 1), 1, 1, block_words=1500
    )
    blocks = sorted(build_mixed_blocks(docs_df, mix).collect())
    assert [block.slot for block in blocks] == list(range(len(blocks)))
    texts_by_doc = defaultdict(list)
    last_slot_by_source = {block.source: block.slot for block in blocks}
    for block in blocks:
        assert block.n_words == sum(
            len(words(passage.text)) for passage in block.passages
        )
        assert block.n_words == 1500 or block.slot == last_slot_by_source[block.source]
        for doc_id, word_from, text in block.passages:
            texts = texts_by_doc[doc_id, block.source]
            texts.append((texts.pop() if word_from else "") + text)
    assert Counter(
        (*key, text) for key, texts in texts_by_doc.items() for text in texts
    ) == Counter(
        (doc_id, source, text.lstrip(" "))
        for doc_id, text, _, source in rows
        if words(text)
    )


def test_mixing_edge_cases_is_independent_of_input_order(spark, folder_with):
    mixed = collect_multiset(
        queries.source_mixing(spark, folder_with(make_edge_case_rows()))
    )
    assert mixed == collect_multiset(
        queries.source_mixing(spark, folder_with(make_edge_case_rows()[::-1]))
    )
    rows = list(mixed.elements())
    assert Counter(row[:2] for row in rows) == Counter(
        (r[0], len(words(r[1]))) for r in make_edge_case_rows()
    )
    targets = {row[5]: row[3] for row in rows}
    assert sum(targets.values()) == 1.5 * sum(row[1] for row in rows)
    for source, target in targets.items():
        assert sum(row[4] for row in rows if row[5] == source) == int(target)


def test_mixed_documents_preserve_columns_and_repeat_by_sample_count(spark):
    docs_df = documents(spark, corpus() + corpus()[:9])
    mix = queries.build_default_mix(docs_df)
    expected = Counter()
    for row in mix.documents.filter("size > 0").collect():
        expected[row.doc_id, row.source, "copy"] += int(row.taken / row.size + 0.5)
    mixed_df = get_mixed_documents(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    assert collect_multiset(mixed_df, "doc_id", "source", "copy") == expected


def test_mixed_documents_follow_schedule_order(spark):
    docs_df = documents(spark, corpus() + corpus()[:9])
    mix = mix_sources(docs_df, {"hot": 2, "small": 1, None: 1}, 1.5, block_words=16)
    sizes = {row[0]: len(words(row[1])) for row in corpus()}
    samples_by_source = defaultdict(list)
    for span in sorted(mix.spans.collect()):
        if span.word_from == 0:
            samples_by_source[span.source].append([span.slot, span.at, span.doc_id, 0])
        samples_by_source[span.source][-1][3] = span.word_to
    ordered_samples = sorted(
        sample for samples in samples_by_source.values() for sample in samples
    )
    expected = [
        doc_id
        for _, _, doc_id, n_words in ordered_samples
        if 2 * n_words >= sizes[doc_id]
    ]
    assert [
        row.doc_id for row in get_mixed_documents(docs_df, mix).collect()
    ] == expected


def test_source_mixing_query_lists_slots_per_document(spark, folder_with):
    data_dir = folder_with(corpus())
    expected = {row[0]: set() for row in corpus()}
    for span in queries.build_default_mix(
        queries.read_input_table(spark, data_dir)
    ).spans.collect():
        expected[span.doc_id].add(span.slot)
    actual = {
        row.doc_id: row.slots
        for row in queries.source_mixing(spark, data_dir).collect()
    }
    assert actual == {doc_id: sorted(slots) for doc_id, slots in expected.items()}
