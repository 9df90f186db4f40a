"""Text cleaning helpers that handle Unicode whitespace, unlike Spark's `trim` and `\\s`."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Remove leading and trailing `characters` from `text`."""
    return btrim(text, lit(characters))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Return `group` of the first match of `pattern`, or null. `\\s` matches Unicode whitespace."""
    return blank_to_null(regexp_extract(text, f"(?U){pattern}", group))


def regex_literal(text: Column) -> Column:
    """Escape `text` so that it matches literally in a regular expression."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def comparable_name(name: Column) -> Column:
    """Normalise a name by lowercasing it, trimming it and collapsing whitespace."""
    return lower(trim(regexp_replace(name, r"(?U)\s+", " ")))


def without_accents(text: Column) -> Column:
    """Replace accented Latin letters in `text` with their base letters."""
    letters = (chr(code) for code in range(0xC0, 0x250))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    accented = "".join(
        letter for letter, base in base_letters.items() if base != letter
    )
    return translate(
        text, accented, "".join(base_letters[letter] for letter in accented)
    )
