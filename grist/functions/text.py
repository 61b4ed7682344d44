"""Text rules as native column expressions.

The jobs read delimited lines the way a Java ``String.split`` with a single
separator character does: trailing empty fields are dropped, a line made only
of separators has no fields, and an empty line has one empty field. Spark's
``split`` keeps trailing empties, so the rule is rebuilt here from ``rtrim``
and ``split``. Everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank means empty or made only of java.lang.Character.isWhitespace
# characters (space, tab, LF, VT, FF, CR, U+001C-U+001F, U+1680,
# U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F, U+3000).
# The no-break space U+00A0 is not whitespace.
_BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"

# A side-list entry is ignored when it holds only characters up to U+0020.
_LOW_CHARS_PATTERN = r"\A[\x00-\x20]*\z"

# An integer is an optional sign followed by ASCII digits, nothing else.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Tokens of the whitespace tokenizer: runs of characters other than space,
# tab, LF, CR and form feed (vertical tab does not split).
_TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` on the single character ``sep``, dropping trailing empty fields.

    ``"a,,b,,"`` gives ``["a", "", "b"]``; ``",,,"`` gives ``[]``; ``""`` gives
    ``[""]``; a null line gives null.
    """
    if len(sep) != 1:
        raise ValueError("split_fields takes a one-character separator")
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(sep))
    empty = F.array().cast("array<string>")
    return F.when((trimmed == "") & (line != ""), empty).otherwise(
        F.split(trimmed, re.escape(sep), -1)
    )


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only Java whitespace; null stays null."""
    return _col(c).rlike(_BLANK_PATTERN)


def is_blank_word_entry(c: Column | str) -> Column:
    """True when a side-list entry holds only characters up to U+0020."""
    return _col(c).rlike(_LOW_CHARS_PATTERN)


def _parse_int(c: Column | str, dtype: str) -> Column:
    c = _col(c)
    return F.when(c.rlike(_INTEGER_PATTERN), c.try_cast(dtype))


def parse_int32(c: Column | str) -> Column:
    """Strict 32-bit integer: optional sign and ASCII digits, else null.

    ``+13``, ``013`` and ``-0`` parse; `` 7``, ``7.0``, ``0x0d``, full-width
    digits and values beyond the 32-bit range give null.
    """
    return _parse_int(c, "int")


def parse_int64(c: Column | str) -> Column:
    """Strict 64-bit integer with the same rule as :func:`parse_int32`."""
    return _parse_int(c, "bigint")


def space_words(line: Column | str) -> Column:
    """Words between single U+0020 spaces, trailing empty words dropped."""
    return split_fields(line, " ")


def whitespace_tokens(line: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(_col(line), F.lit(_TOKEN_PATTERN), 0)
