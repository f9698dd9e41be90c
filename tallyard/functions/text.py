"""Clean and repair free text. Only U+0020 counts as a space; tabs and no-break spaces are kept."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps backslash escapes left by an earlier export to their unescaped values.
LEFTOVER_ESCAPES = {r"\"": '"', r"\r\n": "\n"}

# Matches the remainder of a double-encoded character that has lost a byte.
MOJIBAKE_PATTERN = "[ÃÂ�]"


def _to_mojibake(character: str) -> str:
    """Return the mojibake produced by decoding a character's UTF-8 bytes as Windows-1252."""
    return "".join(
        bytes([b]).decode("cp1252", "ignore") or chr(b) for b in character.encode()
    )


REPAIRS = {
    **LEFTOVER_ESCAPES,
    **{_to_mojibake(chr(code)): chr(code) for code in range(0xA0, 0x100)},
}
REPAIRABLE_PATTERN = r"(?=[\\ÂÃ])(?:{})".format("|".join(map(re.escape, REPAIRS)))


def squeeze(text: Column | str) -> Column:
    """Trim the text, collapse repeated spaces, and convert an empty result to null."""
    trimmed = F.trim(text)
    has_repeats = trimmed.contains("  ")
    return F.when(has_repeats, F.regexp_replace(trimmed, "  +", " ")).when(
        trimmed != "", trimmed
    )


def match_key(text: Column | str) -> Column:
    """Build a comparison key that ignores case and extra spaces."""
    return F.lower(squeeze(text))


def map_value(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in ``mapping``, returning null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), text
    )


def canonicalize(text: Column | str, aliases: Mapping[str, str]) -> Column:
    """Return the canonical form of ``text``, ignoring case and extra spaces, or null if unknown.

    ``aliases`` maps variants to canonical forms; each canonical form also maps to itself.
    """
    lookup = {**{name: name for name in aliases.values()}, **aliases}
    return map_value(
        match_key(text), {key.lower(): name for key, name in lookup.items()}
    )


def needs_repair(text: Column) -> Column:
    return text.rlike(REPAIRABLE_PATTERN)


def repair(text: Column) -> Column:
    """Fix leftover escapes and double-encoded accents, leaving correct accents unchanged.

    The text is split before each broken sequence and only the prefix of each segment is replaced,
    so a replacement is never mistaken for the start of another sequence.
    """

    def repair_prefix(segment: Column) -> Column:
        prefix = F.regexp_extract(segment, rf"\A{REPAIRABLE_PATTERN}", 0)
        suffix = F.substr(segment, F.length(prefix) + 1)
        return F.concat_ws("", map_value(prefix, REPAIRS), suffix)

    return F.array_join(
        F.transform(F.split(text, f"(?={REPAIRABLE_PATTERN})"), repair_prefix), ""
    )


def has_mojibake(text: Column) -> Column:
    return text.rlike(MOJIBAKE_PATTERN)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
