"""Column expressions for statement text. "Space" means U+0020 only, not tabs or non-breaking spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    trim,
    upper,
)

from cardtally.functions import patterns


def trim_trailing(text: Column | str) -> Column:
    """Remove trailing spaces."""
    return rtrim(text)


def squeeze_spaces(text: Column | str) -> Column:
    """Replace each pair of spaces with one in a single pass, so runs of three or four become two."""
    return replace(text, lit("  "), lit(" "))


def normalise_spaces(text: Column | str) -> Column:
    """Collapse consecutive spaces into one and trim both ends."""
    return trim(regexp_replace(text, "  +", " "))


def delete_matches(text: Column | str, regex: Column | str) -> Column:
    """Remove all non-overlapping matches of a Java regular expression."""
    return regexp_replace(text, regex, "")


def first_match(text: Column, regex: str) -> Column:
    """Return the first match of ``regex``, which may be empty, or null if there is no match."""
    return get(regexp_extract_all(text, lit(regex), 0), 0)


def strip_phones(text: Column | str) -> Column:
    """Remove UK phone numbers. This also removes the first ten digits of a longer digit sequence."""
    return delete_matches(text, patterns.PHONE_PATTERN)


def strip_postcodes(text: Column | str) -> Column:
    """Remove uppercase UK postcodes."""
    return delete_matches(text, patterns.POSTCODE_PATTERN)


def strip_country(text: Column | str) -> Column:
    """Remove one trailing country code."""
    return delete_matches(text, patterns.COUNTRY_PATTERN)


def merchant_name(cleaned: Column | str) -> Column:
    """Normalise the case and spacing of a cleaned description to get the merchant name; empty if there is none."""
    return upper(normalise_spaces(cleaned))
