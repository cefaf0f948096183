"""Text rules: missing tokens, Unicode trimming, header names, composed labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a CSV reader treats as missing by default (compared case-sensitively,
# on the whole cell): the empty string and the usual NA spellings.
STANDARD_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
# The full list used by the cleaning jobs: the standard tokens plus the exporter's \N.
MISSING_TOKENS = ("\\N",) + STANDARD_MISSING_TOKENS
# The short explicit list of the generic null-token operator.
BASIC_MISSING_TOKENS = ("\\N", "None", "", "NULL", "NaN", "nan")

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break
# space, ogham space, the en quad to hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(c: Column) -> Column:
    """Strip leading and trailing Unicode white space; ``F.trim`` only removes spaces.

    ``btrim`` with an explicit character set avoids a regular expression per cell.
    """
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def null_if_token(c: Column, tokens=MISSING_TOKENS) -> Column:
    """NULL when the whole cell equals one of ``tokens``, else the cell unchanged."""
    return F.when(~c.isin(*tokens), c)


def is_missing(c: Column, tokens=MISSING_TOKENS, trim: bool = True) -> Column:
    """True when the cell is NULL or (optionally after trimming) equals a missing token."""
    text = c.cast("string")
    if trim:
        text = unicode_trim(text)
    return text.isNull() | text.isin(*tokens)


def normalize_header(name: str) -> str:
    """Header rule: strip, lower-case, spaces to ``_``, parentheses dropped."""
    return name.strip().lower().replace(" ", "_").replace("(", "").replace(")", "")


def full_name(forename: Column, surname: Column) -> Column:
    """Forename and surname joined by one space, a NULL part counting as empty, trimmed."""
    return unicode_trim(F.concat_ws(" ", F.coalesce(forename, F.lit("")), F.coalesce(surname, F.lit(""))))


def year_round(year: Column, rnd: Column) -> Column:
    """Composite ``year_round`` label such as ``1987_3``."""
    return F.concat_ws("_", year.cast("string"), rnd.cast("string"))


def short_label(year: Column, name: Column, width: int = 20) -> Column:
    """The year, one space and the first ``width`` characters of a name."""
    return F.concat_ws(" ", year.cast("string"), F.substring(name, 1, width))
