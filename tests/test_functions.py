"""Tests for column functions. All contact details and corrupted strings are synthetic."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest

from tallyard.functions.coercion import cast_from_text
from tallyard.functions.contacts import clean_country, email_domain, phone_digits
from tallyard.functions.sizes import size_range
from tallyard.functions.text import REPAIRS, repair, squeeze
from tallyard.schema import DATE, MONEY, SMALLINT
from tests.support import evaluate_column_function


def assert_function_results(spark, function, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def reference_parse_values(text: str) -> list | None:
    """Parse comma-separated SQL literals character by character; return None if malformed."""
    tokens, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == "'"
        if character == "," and not in_quotes:
            tokens.append("")
        else:
            tokens[-1] += character
    values = []
    for token in (token.strip(" ") for token in tokens):
        digits = token.removeprefix("-").split(".")
        if (
            len(token) > 1
            and token[0] == token[-1] == "'"
            and "'" not in token[1:-1].replace("''", "")
        ):
            values.append(token[1:-1].replace("''", "'"))
        elif len(digits) <= 2 and all(
            part.isascii() and part.isdigit() for part in digits
        ):
            values.append(token)
        elif token.upper() == "NULL":
            values.append(None)
        else:
            return None
    return values


@pytest.mark.parametrize(
    "declared, good, bad",
    [
        (
            SMALLINT,
            {"012": 12, "-32768": -32768},
            ["32768", "", " 3", "+3", "1e3", "1.0", "3\n"],
        ),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                "-0.005": Decimal("-0.01"),
                "0" * 60 + "7": Decimal(7),
            },
            ["9999999999999.995", "9" * 60, "12,50", "1.", ".5"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            ["2023-02-29", "0000-01-01", "2023-1-01", "2023", "2023-01-01 10:00"],
        ),
    ],
)
def test_cast_from_text_is_strict(spark, declared, good, bad):
    assert_function_results(
        spark,
        lambda text: cast_from_text(text, declared),
        {**good, **dict.fromkeys(bad)},
    )


def test_squeeze_collapses_only_ascii_spaces(spark):
    assert_function_results(
        spark,
        squeeze,
        {"  a   b ": "a b", "   ": None, "": None, "\ta\xa0 \n": "\ta\xa0 \n"},
    )


def test_repair_replaces_only_corrupted_sequences(spark):
    cases = {
        "Ã±u y ñu": "ñu y ñu",
        "Ã\x81rbol Ã‰lite Â¿quÃ©?": "Árbol Élite ¿qué?",
        r"\"a\"\r\nb\n": '"a"\nb\\n',
        "Ãƒ±": "Ã±",
        "perdÃ": "perdÃ",
        "": "",
    }
    assert_function_results(spark, repair, cases)


def test_repair_matches_single_left_to_right_pass(spark):
    def reference_repair(text: str) -> str:
        for corrupted, replacement in REPAIRS.items():
            if text.startswith(corrupted):
                return replacement + reference_repair(text[len(corrupted) :])
        return text and text[0] + reference_repair(text[1:])

    rng = Random(3)
    fragments = [*'ÃÂƒ‚±\xa0\x81\\"rn🌱', r"\r", r"\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    assert_function_results(
        spark, repair, {text: reference_repair(text) for text in texts}
    )


def test_size_range_parses_and_classifies_sizes(spark):
    cases = {
        "35-50": ("range", 35, 50, False),
        " 12 / 4 ": ("range", 12, 4, True),
        "0,45": ("scalar", Decimal("0.45"), Decimal("0.45"), False),
        "40 cm": ("label", None, None, False),
        "1234567890": ("label", None, None, False),
        " ": ("missing", None, None, False),
        None: ("missing", None, None, False),
    }
    assert_function_results(spark, size_range, cases)


def test_contact_fields_are_normalized(spark):
    assert_function_results(spark, phone_digits, {"(01) 2-3": "0123", "n/a ٣": None})
    assert_function_results(
        spark,
        email_domain,
        {"a@ B.example ": "b.example", "a@b@c": None, "a@": None, "a": None},
    )
    countries = {" ESPAÑA": "Spain", "united  kingdom": "United Kingdom"}
    assert_function_results(
        spark, clean_country, {**countries, "Japon ": "Japon", " ": None}
    )
