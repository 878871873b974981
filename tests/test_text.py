"""Tests for the text functions. The malformed labels are synthetic test data."""

import re
import sys
import time
import unicodedata

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from causebridge.functions import text
from tests.support import plain_key

EXPECTED_KEYS = {
    "SECCIÓN 1. TOTAL ATENCIONES DE URGENCIA": "SECCIÓN 1. TOTAL ATENCIONES DE URGENCIA",
    "- Causas sistema circulatorio (I00-I99)": "CAUSAS SISTEMA CIRCULATORIO",
    "Trastornos del Humor (Afectivos) (F30-F39)": "TRASTORNOS DEL HUMOR",
    "COVID-19, VIRUS IDENTIFICADO": "COVID-19, VIRUS IDENTIFICADO",
    "COVID 19 Sospechoso": "COVID 19 SOSPECHOSO",
    " - COVID-19, VIRUS NO IDENTIFICADO U07.2": "COVID-19, VIRUS NO IDENTIFICADO",
    "\xa0.- IRA\xa0Alta (J00-J06)": "IRA ALTA",
    "Neumonía J12-J18": "NEUMONÍA",
    "Neumonia": "NEUMONIA",
    "Neumonía j12": "NEUMONÍA J12",
    "IRA  Alta": "IRA  ALTA",
    "IRA (x) Alta": "IRA ALTA",
    "IRA (x) (y) Alta": "IRA  ALTA",
    "a (b (c) d) e": "A D) E",
    "Influenza (J09": "INFLUENZA (",
    "COVID19 Confirmado": "COVI",
    "J12 Neumonía": "",
    "\t- Influenza": "- INFLUENZA",
    "Influenza\N{EM SPACE}\t": "INFLUENZA",
    "Influenza J09\n": "INFLUENZA J09",
    "Influenza J09\rx": "INFLUENZA",
    "Influenza.": "INFLUENZA.",
    "Fuß (a\nb)": "FUSS (A\nB)",
    "": "",
    None: None,
}
FRAGMENTS = [
    *"()-. \t\n\r\x1c\x85\xa0aJñß17",
    "J12",
    "\N{LINE SEPARATOR}",
    "\N{AMBULANCE}",
]


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.string())}))
    return dict(df.select("value", function("value")).collect())


def test_normalize_label_returns_expected_keys(spark):
    assert (
        apply_column_function(spark, text.normalize_label, list(EXPECTED_KEYS))
        == EXPECTED_KEYS
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=100
    )
)
def test_normalize_label_matches_reference_implementation(spark, labels):
    assert apply_column_function(spark, text.normalize_label, labels) == {
        x: plain_key(x) for x in labels
    }


def test_long_labels_are_normalized_in_linear_time_without_truncation(spark):
    padded = "A" + " " * 300_000 + "B"
    unclosed = "(X " * 200_000
    codes = "J12 X " * 200_000
    expected = {
        f"{padded} (c) D12": padded,
        f"{unclosed}\nend (x)": f"{unclosed}\nEND",
        f"{codes}\nJ12 end": codes.strip(),
    }
    start_time = time.monotonic()
    assert (
        apply_column_function(spark, text.normalize_label, list(expected)) == expected
    )
    assert time.monotonic() - start_time < 60


def test_loose_form_matches_nfd_reference_implementation(spark):
    def reference_loose_form(key):
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", key)
            if unicodedata.category(c) != "Mn"
        )
        return re.sub("[^A-Z0-9]+", " ", "".join(base_chars)).strip()

    characters = map(chr, range(sys.maxunicode))
    decomposable = [c for c in characters if not unicodedata.is_normalized("NFD", c)]
    keys = [f"A{c}1" for c in decomposable + list(map(chr, range(0x400)))] + [
        " , A -- B. "
    ]
    assert apply_column_function(spark, text.loose_form, keys) == {
        key: reference_loose_form(key) for key in keys
    }


def test_character_ngrams_returns_distinct_code_point_trigrams(spark):
    emoji = "\N{AMBULANCE}"
    expected = {
        "AB": [],
        "AAAA": ["AAA"],
        f"A{emoji}\nB": [f"A{emoji}\n", f"{emoji}\nB"],
        None: None,
    }
    assert (
        apply_column_function(
            spark, lambda c: text.character_ngrams(c, 3), list(expected)
        )
        == expected
    )


def test_old_code_mentions_are_extracted_verbatim(spark):
    label = "x (A00-B99.12) ZUR20 A00-B99.1 j12 C01-"
    mentions = apply_column_function(spark, text.old_code_mentions, [label])
    assert mentions[label] == ["A00-B99.1", "R20", "C01"]


def test_title_indent_is_counted_and_removed(spark):
    title = "-\xa0-\N{EM SPACE}- Mood - other"
    assert apply_column_function(spark, text.strip_title_indent, [title]) == {
        title: "Mood - other"
    }
    assert apply_column_function(spark, text.title_indent, [title, "Top-level"]) == {
        title: 3,
        "Top-level": 0,
    }


def test_parse_text_flag_matches_by_substring(spark):
    expected = {"TRUE": True, "untrue": True, "1": False, "False": False, None: None}
    assert (
        apply_column_function(spark, text.parse_text_flag, list(expected)) == expected
    )
