"""String expressions: white-space trimming, lookup keys, status words, option labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendgrid.schema import STATUS_SYNONYMS

# Characters treated as surrounding white space: ASCII white space (tab, line
# feed, vertical tab, form feed, carriage return, space), the information
# separators U+001C..U+001F, next line U+0085, no-break space U+00A0, Ogham
# space U+1680, the spaces U+2000..U+200A, line and paragraph separators
# U+2028 and U+2029, narrow no-break space U+202F, medium mathematical space
# U+205F and ideographic space U+3000.
SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, U+00A0 and other Unicode spaces).

    ``btrim`` with an explicit character set: no regular expression per row.
    """
    return F.btrim(col, F.lit(SPACE_CHARS))


def lookup_key(col: Column) -> Column:
    """Catalog lookup key: surrounding white space removed, then lower case.

    Inner characters are kept, so full-width letters stay full-width. A blank
    value gives an empty string; null stays null.
    """
    return F.lower(strip_space(col))


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only values."""
    return F.coalesce(lookup_key(col) == F.lit(""), F.lit(True))


def normalize_status(col: Column) -> Column:
    """Trim and lower-case a status word, then map legacy words to running or stopped."""
    word = F.lower(strip_space(col))
    legacy = F.create_map(*[F.lit(x) for pair in STATUS_SYNONYMS.items() for x in pair])
    return F.coalesce(F.try_element_at(legacy, word), word)


def option_label(provider: Column, name: Column) -> Column:
    """Label of one choice: the name alone if it already starts with the provider, else 'provider name'."""
    starts = F.startswith(F.lower(name), F.lower(provider))
    return F.when(starts, name).otherwise(F.concat_ws(" ", provider, name))
