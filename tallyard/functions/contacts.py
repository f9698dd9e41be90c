"""Normalize names, phone numbers, email addresses and countries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.text import canonicalize, squeeze

# Maps Spanish country names to the English names used in reports.
COUNTRIES = {
    "Australia": "Australia",
    "EEUU": "USA",
    "España": "Spain",
    "Francia": "France",
    "Inglaterra": "United Kingdom",
    "Japón": "Japan",
}


def full_name(*parts: Column | str) -> Column:
    """Join the non-empty name parts with single spaces, or return null if there are none."""
    return squeeze(F.concat_ws(" ", *parts))


def phone_digits(phone: Column | str) -> Column:
    """Extract a phone number's ASCII digits, keeping leading zeros; null if there are none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]+", ""), F.lit(""))


def email_domain(email: Column | str) -> Column:
    """Extract the lowercase domain; null unless the address has exactly one @ and a domain."""
    domain = F.regexp_extract(email, r"\A[^@]*+@([^@]*+)\z", 1)
    return F.nullif(F.lower(F.trim(domain)), F.lit(""))


def clean_country(country: Column | str) -> Column:
    """Map known countries to their English names and normalize spaces in any other value."""
    return F.coalesce(canonicalize(country, COUNTRIES), squeeze(country))
