"""Synthetic test documents and pure Python reference implementations for the operators."""

import re
from collections import Counter
from random import Random

import pyarrow as pa

split_words = re.compile(r"[^\x20\x09-\x0D]+").findall

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

SYLLABLES = {
    "de": "sch ein ung keit ü ach ver ß lich ge".split(),
    "en": "th ing wh ea ly sh ou tion ed ble".split(),
    "es": "ción ñ ado rr ez os que ja ll ue".split(),
    "fr": "eau é oi ç eux ment è aux ier ai".split(),
}

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """
    _salt base_failed bucket component component_id copy count digest domain draw end epoch family
    fingerprint found kept keys label lang_pred leaf length n_tokens n_words node number offset
    piece place quality rank row score serial shard spans start version votes weight words a.b
""".split()


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate synthetic sentences from syllables typical of the given language."""
    rng = Random(seed)

    def generate_word(index: int) -> str:
        separator = ".\n" if index % 36 == 35 else ". " if index % 9 == 8 else " "
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + separator

    return "".join(map(generate_word, range(num_words))).rstrip()


def documents(spark, rows: list, clashing: bool = False, partitions: int = 3):
    """Build a documents DataFrame from strings or dicts. IDs default to the 0-based row index."""
    table = pa.Table.from_pylist(make_documents(rows), DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["mine"] * len(rows), "string"))
    return spark.createDataFrame(table).coalesce(partitions)


def make_documents(rows: list) -> list[dict]:
    records = [row if isinstance(row, dict) else {"text": row} for row in rows]
    defaults = {"lang": "en", "source": "src0", "n_chars": None}
    return [{"doc_id": index, **defaults, **row} for index, row in enumerate(records)]


# Covers nulls in every column, empty and very long texts, duplicate rows, and a doc_id collision.
EDGE_CASE_ROWS = make_documents(
    [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 + 34 = 46",
        "one",
        "😀 naïve\u00a0İ\u2003ǅ e\u0301 <|endoftext|> it's\x00 \ufeff,",
        generate_text(60_000, 1),
        "a" * 20_000 + " " + "7" * 20_000,
        {"text": generate_text(80, 2), "lang": None, "source": None},
        {"text": generate_text(80, 3), "doc_id": None},
        *[{"text": generate_text(80, 4), "doc_id": 40}] * 3,
        {"text": generate_text(80, 5), "doc_id": 40},
        dict.fromkeys(DOCUMENT_SCHEMA.names),
    ]
)


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_no_python_or_cross_join(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|MapInArrow|CartesianProduct|NestedLoop", plan)
