"""Parse and normalize user-entered ERP labels, product families and ids."""

from __future__ import annotations

import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    right,
    rtrim,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

FAMILY_LENGTH = 5

# Legal entity suffixes, which appear inconsistently in company names.
LEGAL_FORMS = (
    "AG",
    "CO",
    "COMPANY",
    "CORP",
    "CORPORATION",
    "GMBH",
    "INC",
    "LIMITED",
    "LLC",
    "LTD",
    "PLC",
)


def lot_label(comment: Column, delimiter: str) -> Column:
    """Return the text before the first delimiter, or the whole comment if there is no delimiter."""
    return substring_index(comment, delimiter, 1)


def product_family(description: Column) -> Column:
    """Return the last five characters of an item description, or null if it is null or empty."""
    return nullif(right(description, lit(FAMILY_LENGTH)), lit(""))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, which preserves length and is locale-independent."""
    # Nearly all ids are already uppercase, and the regex check is much cheaper than translate.
    return when(
        text.rlike("[a-z]"), translate(text, ascii_lowercase, ascii_uppercase)
    ).otherwise(text)


def fold(text: Column) -> Column:
    """Normalize text for comparisons that ignore ASCII case and trailing spaces."""
    return ascii_upper(rtrim(text))


def normalize_id(text: Column) -> Column:
    """Normalize an id by trimming spaces and uppercasing ASCII letters."""
    return ascii_upper(trim(text))


def id_stem(key: Column) -> Column:
    """Strip an alphabetic suffix that follows the number in an id key, such as ``-OLD`` in ``AA0062-OLD``."""
    return regexp_replace(key, r"(?<=[0-9])[-_/. ]+[A-Z]+\z", "")


def name_key(name: Column) -> Column:
    """Normalize a company name: uppercase it and strip accents, punctuation, whitespace and legal entity suffixes."""
    base_chars = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x180))
    }
    accented = [
        letter for letter, base in base_chars.items() if base in ascii_uppercase
    ]
    unaccented_name = translate(
        upper(name),
        "".join(accented),
        "".join(base_chars[letter] for letter in accented),
    )
    return regexp_replace(
        unaccented_name, rf"\b(?:{'|'.join(LEGAL_FORMS)})\b|[^\p{{L}}\p{{N}}]", ""
    )
