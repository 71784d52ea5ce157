"""Text expressions shared by the operators.

Keys and name sorts follow the stored tables' collation: case, accents and
trailing spaces do not matter, leading spaces do. ``fold`` turns a string into
that comparison form (lower case, accents removed, trailing spaces removed) so
that joins, duplicate checks and orderings all use one JVM-side expression
that stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Map every accented Latin letter in U+00C0..U+024F to its base letter.

    Built from the Unicode decomposition: a letter whose canonical
    decomposition starts with an ASCII letter followed by combining marks maps
    to that ASCII letter.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base = decomposed[0]
        if len(decomposed) > 1 and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

# Characters removed at both ends of form input: space, tab, line feed,
# carriage return, NUL and vertical tab.
FORM_BLANKS = " \t\n\r\x00\x0b"
# Characters removed at both ends of notes: space, tab and line breaks.
NOTE_BLANKS = " \t\n\r"


# Text shown for an employee with no position or department.
UNASSIGNED = "Sin asignar"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(c: Column | str) -> Column:
    return F.translate(col_of(c), ACCENTED, UNACCENTED)


def fold(c: Column | str) -> Column:
    """Comparison form of a text key: lower case, no accents, no trailing spaces."""
    return F.lower(strip_accents(F.rtrim(col_of(c))))


def trim_chars(c: Column | str, chars: str) -> Column:
    """Remove any of ``chars`` at both ends (Spark's ``trim`` only strips spaces)."""
    return F.btrim(col_of(c), F.lit(chars))


def trim_form(c: Column | str) -> Column:
    return trim_chars(c, FORM_BLANKS)


def trim_notes(c: Column | str) -> Column:
    return trim_chars(c, NOTE_BLANKS)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL (SQL ``CONCAT``)."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def lenient_full_name(first: Column | str, last: Column | str) -> Column:
    """Name joined as a web page would: a missing part reads as empty text."""
    return F.concat(F.coalesce(col_of(first), F.lit("")), F.lit(" "), F.coalesce(col_of(last), F.lit("")))


def upper_first(c: Column | str) -> Column:
    """Upper-case the first character and keep the rest as stored."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))
