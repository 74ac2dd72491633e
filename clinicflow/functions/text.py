"""Text expressions: legacy charset decoding, whitespace trimming and LIKE terms."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Windows-1252 differs from ISO-8859-1 only in bytes 0x80-0x9F. The table is
# built from Python's codec: 27 bytes have assigned characters (the euro sign,
# curly quotes, dashes, ...); the five unassigned ones keep their own code point.
_HIGH_BYTES = range(0x80, 0xA0)


def _cp1252_char(byte: int) -> str:
    try:
        return bytes([byte]).decode("cp1252")
    except UnicodeDecodeError:
        return chr(byte)


LATIN1_HIGH = "".join(chr(b) for b in _HIGH_BYTES)
CP1252_HIGH = "".join(_cp1252_char(b) for b in _HIGH_BYTES)


def decode_cp1252(col: Column | str) -> Column:
    """Decode Windows-1252 bytes to text; every byte maps to one character.

    ISO-8859-1 decoding is total, so only the 0x80-0x9F block needs a
    character-wise translation afterwards. Strings pass through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.decode(c, "ISO-8859-1"), LATIN1_HIGH, CP1252_HIGH)


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def blank_to_null(col: Column) -> Column:
    """NULL for empty text, the text otherwise."""
    return F.nullif(col, F.lit(""))


def default_if_blank(col: Column, default: str) -> Column:
    """A JavaScript-style ``value || default``: NULL and '' both take the default."""
    return F.coalesce(blank_to_null(col), F.lit(default))


def contains_pattern(term: str) -> str:
    """LIKE pattern for 'contains term'; % and _ inside the term stay wildcards.

    Backslashes are escaped so that they match themselves.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def icontains(col: Column, term: str) -> Column:
    """Case-insensitive (not accent-insensitive) contains test with LIKE wildcards."""
    return F.upper(col).like(contains_pattern(term.upper()))


def digits(col: Column) -> Column:
    """All decimal digits of the text, in order."""
    return F.regexp_replace(col, "[^0-9]", "")


def _bare_lower(char: str) -> str:
    """A letter in lower case without the marks that Unicode decomposition splits off."""
    return unicodedata.normalize("NFD", char)[0].lower()



def without_accents(col: Column) -> Column:
    """The text in lower case and without accents, for letters of Windows-1252; others stay as they are."""
    letters = [c for c in (chr(b) if b < 0x80 else bytes([b]).decode("cp1252", "ignore") for b in range(256)) if c.isalpha()]
    return F.translate(col, "".join(letters), "".join(map(_bare_lower, letters)))
