"""Small synthetic corpora and shared test helpers."""

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow as pa

from causebridge.llm.sql import statement

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Function words and syllables of three synthetic languages.
LANGUAGES = {
    "aa": (
        "the of and to in is that it".split(),
        "th er on an re ing ed st wh ly".split(),
    ),
    "bb": (
        "der die und von zu das mit ist".split(),
        "sch ung ei ä keit ge ber tz ü en".split(),
    ),
    "cc": ("и в не на что он с как".split(), "ов ни ра ко ст ло ше ты да ель".split()),
}
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row key copy times digest size lot words kept shard slot part a.b".split()
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, length: int = 120, lang: str = "aa") -> str:
    rng, (function_words, syllables) = random.Random(f"{seed}{lang}"), LANGUAGES[lang]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(function_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + "." * (position % 12 == 11) for position in range(length)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\n\v\f\r", "aa", None),
        (4, generate_text(4), "aa", "books"),
        (4, generate_text(4), "aa", "books"),
        (4, generate_text(5, lang="bb"), "bb", "books"),
        (None, generate_text(4), "aa", "web"),
        (None, None, None, None),
        (5, generate_text(6, 30_000), "aa", "books"),
        (6, "x" * 70_000, "aa", "web"),
        (7, "Ünï çödé nb sp 𝒳 漢字 \x00 \x1c\x85 İ", "bb", "Émile"),
        (8, "1234 !!", "cc", "web"),
        (-(2**63), "one", "aa", "web"),
        (2**63 - 1, "ONE", "aa", ""),
    ]


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark, rows: list[tuple], num_partitions: int = 3):
    """Build a documents DataFrame with an extra column for each of CONFLICTING_COLUMNS."""
    arrow_table = table(rows)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE) if lower else text or "",
    )


def collect_multiset(df, *columns: str) -> Counter:
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def run_reference_sql(query_name: str, documents: pa.Table) -> Counter:
    """Run a query's reference SQL on the documents in DuckDB and return a multiset of rows."""
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return Counter(connection.sql(statement(query_name)).fetchall())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df) -> None:
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(df))
