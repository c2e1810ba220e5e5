"""Matching and classifying message texts and channel names."""

import operator
import re
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch import vocabulary

KeywordRules = Mapping[str, Sequence[str]]

# Spark lowercases this letter to two characters, whereas SQL databases return a plain 'i'.
DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"

# The only two non-ASCII characters whose lowercase form contains an ASCII letter.
_ASCII_LOOKALIKES = ("\N{KELVIN SIGN}", DOTTED_I)

# Matches an amount such as 1,250.50. It starts only at the first digit of a run and uses
# possessive quantifiers, so matching takes linear time even on long digit runs.
_AMOUNT_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:,[0-9]{3})*+(?:\.[0-9]++)?+"


def sql_text(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` for all-ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def fold_case(text: Column, keywords: Sequence[str]) -> tuple[Column, list[str]]:
    """Case-fold text and keywords so that ``contains`` is case-insensitive for ASCII only.

    If all keywords are ASCII, lowercasing other letters cannot affect a match, so the faster
    ``lower`` is used.
    """
    folded_keywords = [keyword.encode().lower().decode() for keyword in keywords]
    if not all(keyword.isascii() for keyword in keywords):
        return ascii_lower(text), folded_keywords
    for lookalike in _ASCII_LOOKALIKES:
        text = F.replace(text, F.lit(lookalike), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.lower(text), folded_keywords


def first_matching_rule(
    folded_text: Column, rules: KeywordRules, default: str | None = None
) -> Column:
    """Return the label of the first rule with a keyword in ``folded_text``, or ``default``."""
    labels = [
        F.when(
            reduce(operator.or_, map(folded_text.contains, keywords), F.lit(False)),
            label,
        )
        for label, keywords in rules.items()
    ]
    return F.coalesce(*labels, F.lit(default))


def content_category(
    text: Column, rules: KeywordRules = vocabulary.CONTENT_CATEGORIES
) -> Column:
    """Categorize a message by keyword. Substrings match, so 'wholesale' counts as a promotion."""
    folded_text = F.lower(F.replace(text, F.lit(DOTTED_I), F.lit("i")))
    return first_matching_rule(folded_text, rules, vocabulary.GENERAL_CONTENT)


def stock_state(text: Column, rules: KeywordRules = vocabulary.STOCK_STATES) -> Column:
    """Return the stock status mentioned in the text ('out' or 'in'), or null if there is none."""
    folded_text, _ = fold_case(
        text, [phrase for phrases in rules.values() for phrase in phrases]
    )
    return first_matching_rule(folded_text, rules)


def quoted_price(
    text: Column, currencies: Sequence[str] = vocabulary.CURRENCIES
) -> Column:
    """Extract the first amount before a currency: 1250 for '1,250 Birr', null for 'ETB 300'."""
    currency_pattern = "|".join(re.escape(currency) for currency in currencies)
    amount = F.regexp_substr(
        text, F.lit(rf"{_AMOUNT_PATTERN}(?= *+(?i:{currency_pattern}))")
    )
    return F.replace(amount, F.lit(","), F.lit("")).cast("double")


def matches_search(folded_text: Column, query: str) -> Column:
    """Check whether the text contains the query. Both must be normalized by :func:`fold_case`.

    As in SQL LIKE, ``%`` matches any sequence of characters and ``_`` exactly one; everything else
    is literal. Atomic groups match each segment at its first occurrence to prevent backtracking.
    """
    longest_literal = max(re.split("[%_]", query), key=len)
    if longest_literal == query:
        return folded_text.contains(query)
    segments = [
        "".join(
            "." if character == "_" else rf"\x{{{ord(character):x}}}"
            for character in segment
        )
        for segment in query.split("%")
    ]
    pattern = r"(?s)\A" + "".join(f"(?>.*?{segment})" for segment in segments)
    return folded_text.contains(longest_literal) & folded_text.rlike(pattern)


def extract_distinct_terms(text: Column, min_letters: int = 4) -> Column:
    """Extract the distinct sequences of at least ``min_letters`` consecutive letters."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    )


def extract_mentioned_handles(text: Column) -> Column:
    """Extract the handles that follow an ``@``, preserving case."""
    return F.regexp_extract_all(text, F.lit("@([A-Za-z0-9_]+)"), 1)


def extract_distinct_words(text: Column, min_letters: int = 4) -> Column:
    """Extract the distinct lowercased words, excluding ``@mentions`` and URLs."""
    return extract_distinct_terms(
        F.regexp_replace(F.lower(text), r"@\w+|https?://\S+", " "), min_letters
    )
