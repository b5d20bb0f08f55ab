"""Text expressions used when normalising names, scores and page cells."""

from __future__ import annotations

import html
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_token(name: Column | str) -> Column:
    """Text after the last space; a trailing space gives '' and a name
    without a space is its own last token."""
    return F.substring_index(_col(name), " ", -1)


def suffix_flag(text: Column | str, marker: str = "*") -> Column:
    """1 if the text ends with the marker, else 0."""
    return _col(text).endswith(F.lit(marker)).cast("int")


def strip_marker(text: Column | str, marker: str = "*") -> Column:
    """Removes every literal occurrence of the marker."""
    return F.replace(_col(text), F.lit(marker), F.lit(""))


def is_digits(text: Column | str) -> Column:
    """True if the text is a non-empty string of ASCII digits."""
    return _col(text).rlike(r"^[0-9]+\z")


def trimmed(text: Column | str) -> Column:
    """Removes leading and trailing spaces."""
    return F.trim(_col(text))


def strip_tags(source: Column | str) -> Column:
    """Removes every tag, keeping the text between them."""
    return F.regexp_replace(_col(source), "<[^>]*>", "")


# A character reference: by name, or by number in decimal or hexadecimal digits.
_REFERENCE = r"&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
# Characters by name, and by those numbers that browsers read as Windows-1252.
_CHARACTERS = "\n".join(f"{name}\t{html.unescape(f'&{ref};')}" for name, ref in [
    *((name, name) for name in ["apos", *name2codepoint]), *((n, f"#{n}") for n in range(128, 160))])


def _character(ref: Column) -> Column:
    """The character of a reference without '&' and ';', NULL for unknown names."""
    known = F.str_to_map(F.lit(_CHARACTERS), F.lit("\n"), F.lit("\t"))
    number = F.when(ref.rlike("^#[xX]"), F.conv(F.substring(ref, 3, 6), 16, 10)).when(
        ref.startswith("#"), F.substring(ref, 2, 7)).cast("int")
    no_character = (number == 0) | number.between(0xD800, 0xDFFF) | (number > 0x10FFFF)
    utf32 = F.unhex(F.lpad(F.hex(F.when(no_character, 0xFFFD).otherwise(number)), 8, "0"))
    return F.coalesce(known[F.coalesce(number.cast("string"), ref)], F.decode(utf32, "UTF-32"))


def decode_entities(text: Column | str) -> Column:
    """Decodes character references once, so that '&amp;lt;' becomes '&lt;';
    those with unknown names stay as they are."""
    text = _col(text)
    decoded = F.zip_with(
        F.split(text, _REFERENCE), F.regexp_extract_all(text, F.lit(_REFERENCE), F.lit(1)),
        lambda before, ref: F.concat(before, F.when(ref.isNull(), "").otherwise(
            F.coalesce(_character(ref), F.concat(F.lit("&"), ref, F.lit(";"))))))
    return F.when(text.contains("&"), F.array_join(decoded, "")).otherwise(text)


def cell_text(source: Column | str) -> Column:
    """Text of a cell: tags removed and entities decoded, not trimmed."""
    return decode_entities(strip_tags(source))


def digits_order(text: Column | str) -> Column:
    """A value that orders digit strings by their numeric value, whatever
    their length: (number of significant digits, significant digits)."""
    significant = F.regexp_replace(_col(text), r"^0+(?=[0-9])", "")
    return F.struct(F.length(significant).alias("n"), significant.alias("d"))
