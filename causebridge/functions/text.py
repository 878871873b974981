"""String expressions for normalizing labels into join keys and parsing worksheet cells."""

import string
import unicodedata
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace. Java's \s and Spark's trim only handle ASCII whitespace.
_SPACE = r"\p{IsWhite_Space}"
# Matches only from the start of a whitespace run, so long padding is scanned once.
_LEADING_SPACE = rf"(?<!{_SPACE}){_SPACE}*+"
# Matches through a line's last non-whitespace character. Patterns use it to skip a line that cannot
# match instead of retrying at every position, which keeps matching linear on long pasted text.
_REST_OF_LINE = rf"[^\n]*(?<!{_SPACE})"

# Characters that forms use to indent a label.
_LABEL_INDENT = r"[ \-.]"
# An ICD-10 category such as J12, and one with an optional subcategory such as U07.1.
_LEGACY_CATEGORY_PATTERN = "[A-Z][0-9][0-9]"
_LEGACY_CODE_PATTERN = rf"{_LEGACY_CATEGORY_PATTERN}(?:\.[0-9])?"

NormalizationStep = Callable[[Column | str], Column]


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{_SPACE}++|{_LEADING_SPACE}\z", "")


def replace_nbsp(label: Column | str) -> Column:
    """Replace non-breaking spaces with regular spaces."""
    return F.replace(label, F.lit("\xa0"), F.lit(" "))


def strip_label_prefix(label: Column | str) -> Column:
    """Remove the leading spaces, hyphens and dots that indent a label on its form."""
    return F.regexp_replace(label, rf"\A{_LABEL_INDENT}++", "")


def strip_parentheses(label: Column | str) -> Column:
    """Replace each single-line ``(...)`` and its surrounding whitespace with one space.

    Groups do not nest: each ends at the first closing parenthesis.
    """
    group = r"\([^\n)]*+\)"
    word = rf"[^({_SPACE}]++"
    unclosed = rf"(?!{group})\({_REST_OF_LINE}"
    prefix = rf"(?:{_SPACE}*+(?:{word}|{unclosed}))*+"
    return F.regexp_replace(label, rf"\G({prefix}){_SPACE}*+{group}{_SPACE}*+", "$1 ")


def strip_embedded_code(label: Column | str) -> Column:
    """Truncate the last line at its first ICD-10 code, even if the code is inside a word."""
    suffix = rf"{_LEADING_SPACE}{_LEGACY_CATEGORY_PATTERN}[^\n]*+\z"
    return F.regexp_replace(
        label, rf"{suffix}|({_LEGACY_CATEGORY_PATTERN}{_REST_OF_LINE})", "$1"
    )


def upper_and_strip(label: Column | str) -> Column:
    """Uppercase and trim. The collation makes the result independent of the JVM's locale."""
    return trim_whitespace(F.upper(F.collate(label, "UNICODE")).cast("string"))


# Order matters: a code in parentheses must not truncate the text after it, and only codes that
# are uppercase in the raw label are stripped.
NORMALIZATION_STEPS: tuple[NormalizationStep, ...] = (
    replace_nbsp,
    strip_label_prefix,
    strip_parentheses,
    strip_embedded_code,
    upper_and_strip,
)


def normalize_label(
    label: Column | str, steps: Iterable[NormalizationStep] = NORMALIZATION_STEPS
) -> Column:
    """Normalize a label into the join key shared by records and dictionary entries.

    Accents, inner spaces and nulls are preserved. Apply it only once: normalization is not
    idempotent.
    """
    text = F.col(label) if isinstance(label, str) else label
    for step in steps:
        text = step(text)
    return text


@cache
def _build_accent_map() -> dict[str, str]:
    """Map characters that decompose into an ASCII capital plus combining marks to that capital."""
    bases = {
        chr(n): unicodedata.normalize("NFD", chr(n))[0] for n in range(0x80, 0xD800)
    }
    return {
        char: base for char, base in bases.items() if base in string.ascii_uppercase
    }


def loose_form(key: Column | str) -> Column:
    """Strip accents from a key and collapse each run of punctuation or whitespace to one space."""
    accent_map = _build_accent_map()
    unaccented = F.translate(key, "".join(accent_map), "".join(accent_map.values()))
    return F.trim(
        F.regexp_replace(F.regexp_replace(unaccented, r"\p{Mn}", ""), "[^A-Z0-9]+", " ")
    )


def character_ngrams(text: Column | str, size: int) -> Column:
    """Extract the distinct n-grams of ``size`` code points in a single pass."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
    )


def old_code_mentions(label: Column | str) -> Column:
    """Extract the distinct ICD-10 codes and code ranges from a raw label, verbatim."""
    pattern = F.lit(f"{_LEGACY_CODE_PATTERN}(?:-{_LEGACY_CODE_PATTERN})?")
    return F.array_distinct(F.regexp_extract_all(label, pattern, 0))


def strip_title_indent(title: Column | str) -> Column:
    """Remove the leading hyphens and whitespace that encode a title's depth in the hierarchy."""
    return F.regexp_replace(title, rf"\A[-{_SPACE}]++", "")


def title_indent(title: Column | str) -> Column:
    """Return a title's depth in the hierarchy by counting the hyphens in its indent."""
    return F.regexp_count(F.regexp_extract(title, rf"\A[-{_SPACE}]*+", 0), F.lit("-"))


def has_text(cell: Column | str) -> Column:
    """Check whether a cell contains a non-whitespace character. A null cell yields null."""
    return F.regexp_like(cell, F.lit(f"[^{_SPACE}]"))


def parse_text_flag(cell: Column | str) -> Column:
    """Check for the case-insensitive substring ``true``, so ``untrue`` is true and ``1`` is not."""
    return F.lower(cell).contains("true")
