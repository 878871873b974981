"""Test fuzzy matching against brute-force pairwise comparison, using synthetic typos."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest

from causebridge.operators import similarity
from causebridge.operators.classification import build_master
from causebridge.operators.curation import unmapped_keys
from causebridge.operators.proposals import propose_entries
from causebridge.operators.resolver import build_resolver
from causebridge.schema import DICTIONARY_SCHEMA, REVIEW_SCHEMA, SHEET_SCHEMA
from tests.support import (
    edit_distance,
    entry,
    make_df,
    sort_rows,
    add_typos,
    plain_key,
    make_records_from_labels,
    collect_sorted_rows,
    make_sheet_rows,
)

ALPHABET = "AB$Ñ\N{AMBULANCE}"


def words(rng, count, lengths):
    generated = (
        "".join(rng.choices(ALPHABET, k=rng.choice(lengths))) for _ in range(count)
    )
    return sorted(set(generated))


def make_resolver(spark, codes):
    entries = [
        entry(position, key, code) for position, (key, code) in enumerate(codes.items())
    ]
    return build_resolver(make_df(spark, DICTIONARY_SCHEMA, entries))


@pytest.mark.parametrize(("max_distance", "count"), [(3, 3), (3, 100), (1, 100)])
def test_nearest_labels_match_brute_force(spark, max_distance, count):
    rng = Random(count)
    codes = {key: key[0] for key in words(rng, 40, range(1, 14))}
    labels = [
        add_typos(rng, key, n, ALPHABET) for key in codes for n in (1, 2, 3, 3, 4, 5)
    ]
    expected = []
    for key, record_count in Counter(x for x in labels if x and x not in codes).items():
        ranked = sorted(
            (edit_distance(key, known_key), known_key) for known_key in codes
        )[:count]
        expected += [
            (key, rank, known_key, distance, codes[known_key], record_count)
            for rank, (distance, known_key) in enumerate(ranked, 1)
            if distance <= max_distance
        ]
    resolver = make_resolver(spark, codes)
    unmapped = unmapped_keys(make_records_from_labels(spark, [*labels, None]), resolver)
    actual = similarity.find_nearest_labels(unmapped, resolver, max_distance, count)
    assert collect_sorted_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(2, 5)])
def test_similar_titles_match_brute_force(spark, threshold):
    def extract_trigrams(text):
        return {text[start : start + 3] for start in range(len(text) - 2)}

    rng = Random(2)
    titles = words(rng, 150, [2, 3, 4, 5, 6, 9, 12, 19, 30, 200])
    titles += titles[:5]
    labels = {
        add_typos(rng, text, n, ALPHABET + "Z")
        for text in titles
        for n in (0, 1, 1, 2, 4)
    }
    expected = []
    for key, (code, title) in product(labels - {titles[0]}, enumerate(titles)):
        overlap = len(extract_trigrams(key) & extract_trigrams(title))
        union_size = len(extract_trigrams(key) | extract_trigrams(title))
        if overlap and overlap >= threshold * union_size:
            expected.append((key, str(code), f"{title} (x)", overlap / union_size))
    rows = [(str(code), f"- {title} (x)") for code, title in enumerate(titles)]
    sheet = make_df(
        spark,
        SHEET_SCHEMA,
        make_sheet_rows(*rows, ("1", titles[-9]), ("untitled", None)),
    )
    records = make_records_from_labels(spark, [*labels, None])
    unmapped = unmapped_keys(records, make_resolver(spark, {titles[0]: "known"}))
    actual = similarity.find_similar_titles(unmapped, build_master(sheet), threshold)
    assert collect_sorted_rows(actual) == sort_rows(expected)


def test_spelling_clusters_match_brute_force(spark):
    rng = Random(3)
    chain = ["C" * length for length in range(5, 40)]
    labels = [
        *words(rng, 200, [1, 4, 5, 6]),
        *chain,
        *chain[:3],
        "XY\nZW",
        "XYZW",
        "XZYW",
        "-",
    ]
    codes = {
        chain[0]: "one",
        chain[-1] + "C": "one",
        "XYZW": "a",
        "XYZWW": "b",
        "UNUSED": "c",
    }
    record_counts = Counter(filter(None, map(plain_key, labels)))
    cluster_by_key = {key: {key} for key in [*record_counts, *codes]}
    for a, b in combinations(list(cluster_by_key), 2):
        if abs(len(a) - len(b)) <= 1 and edit_distance(a, b) == 1:
            merged = cluster_by_key[a] | cluster_by_key[b]
            cluster_by_key.update(dict.fromkeys(merged, merged))
    expected = []
    for key, members in cluster_by_key.items():
        known_codes = {codes[member] for member in members if member in codes}
        code = known_codes.pop() if len(known_codes) == 1 else None
        expected.append((key, min(members), len(members), record_counts[key], code))
    actual = similarity.cluster_spellings(
        make_records_from_labels(spark, [*labels, None]), make_resolver(spark, codes)
    )
    assert collect_sorted_rows(actual) == sort_rows(expected)


def test_detects_typo_at_end_of_very_long_label(spark):
    text = "".join(Random(4).choices(ALPHABET, k=30_000))
    records = make_records_from_labels(spark, [text + "AB", text + "AC", text + "XY"])
    actual = similarity.cluster_spellings(records, make_resolver(spark, {}))
    assert collect_sorted_rows(actual, "family_size") == [(1,), (2,), (2,)]


def test_proposals_include_only_undisputed_variants_and_map_their_records(spark):
    resolver = make_resolver(
        spark, {"NEUMONÍA AGUDA": "a", "GRADO I": "b", "GRADO II": "c"}
    )
    variants = ["neumonia -- aguda.", *[" - Neumonía aguad"] * 2, "NEUMONÍA AGUAD"]
    records = make_records_from_labels(
        spark, [*variants, "Grado IX", "Neumonía ayuda", "Otra", None]
    )
    votes = {"neumonía aguad": "a", "neumonía ayuda": "z"}
    reviews = [
        {"revision_id": review_id, "glosa_causa": label, "codigo_asignado": code}
        for review_id, (label, code) in enumerate(votes.items())
    ]
    proposals = propose_entries(
        records, resolver, make_df(spark, REVIEW_SCHEMA, reviews)
    )
    assert collect_sorted_rows(
        proposals, "glosa_original", "codigo_tallo_cie11", "records", "confirmed"
    ) == [
        (" - Neumonía aguad", "a", 3, True),
        ("neumonia -- aguda.", "a", 1, False),
    ]
    entries = proposals.withColumnRenamed("records", "orden").select(
        DICTIONARY_SCHEMA.names
    )
    remaining = unmapped_keys(records, resolver.unionByName(build_resolver(entries)))
    assert collect_sorted_rows(remaining) == [
        ("GRADO IX", 1),
        ("NEUMONÍA AYUDA", 1),
        ("OTRA", 1),
    ]


def test_proposals_exclude_different_abbreviations_antonyms_and_disputed_keys(spark):
    resolver = make_resolver(
        spark, {"IRA ALTA": "a", "HIPERTENSIÓN": "b", "BRONQUITIS": "c"}
    )
    labels = [
        "ITU Alta",
        "Hipotensión",
        "Bronquitis B",
        "Bronquitos",
        "Bronquitiz",
        "Bronqutis",
    ]
    votes = [
        ("Bronquitos", "x"),
        ("Bronquitos", "y"),
        ("Bronquitiz", "c"),
        ("Bronquitiz", "x"),
    ]
    reviews = [
        {"revision_id": review_id, "glosa_causa": label, "codigo_asignado": code}
        for review_id, (label, code) in enumerate(votes)
    ]
    records = make_records_from_labels(spark, labels)
    proposals = propose_entries(
        records, resolver, make_df(spark, REVIEW_SCHEMA, reviews)
    )
    assert collect_sorted_rows(proposals, "glosa_original") == [("Bronqutis",)]
