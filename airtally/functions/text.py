"""Normalize names, addresses and currency codes. Arguments are column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    collate,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

# The operator's home country and currency, used as defaults for missing values.
HOME_COUNTRY = "Nigeria"
HOME_CURRENCY = "NGN"

# Lowercase aliases of the home currency.
HOME_CURRENCY_SPELLINGS = ("ngn", "naira", "nigerian naira")

# Punctuation that marks a word boundary in a name. The apostrophe is excluded.
WORD_SEPARATORS = '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'

# Unicode whitespace characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex for the same characters. The Unicode property is five times as fast as listing them.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase using Unicode's default rules. Without the collation, Spark uses the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: Column | str) -> Column:
    """Convert to uppercase using Unicode's default rules."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_text(text: str) -> Column:
    """Lowercase and trim the text, collapsing consecutive whitespace to a single space."""
    return trim(regexp_replace(lower_case(text), f"{_WHITESPACE_PATTERN}+", " "))


def title_case(text: str) -> Column:
    """Lower case with a capital at the start of each word: ``mary-jane o'neil`` is ``Mary-Jane O'neil``.

    Spark's ``initcap`` starts a word only after a plain space.
    """
    separators = "".join("\\" + character for character in WORD_SEPARATORS)
    words = split(lower_case(text), f"(?<=[{_WHITESPACE_PATTERN}{separators}])")
    capitalized = transform(
        words,
        lambda word: concat(upper_case(substring(word, 1, 1)), substr(word, lit(2))),
    )
    return array_join(capitalized, "")


def normalize_currency(
    currency: str,
    home_currency: str = HOME_CURRENCY,
    aliases: Sequence[str] = HOME_CURRENCY_SPELLINGS,
) -> Column:
    """Map nulls and known aliases to ``home_currency``; trim and uppercase any other value."""
    trimmed = btrim(currency, lit(WHITE_SPACE))
    # Most rows already hold the home currency code, so the first comparison short-circuits the alias check.
    is_home = (coalesce(currency, lit(home_currency)) == home_currency) | lower_case(
        trimmed
    ).isin(*aliases)
    return when(is_home, home_currency).otherwise(upper_case(trimmed))
