"""Strict parsing helpers for raw text fields.

Raw inputs arrive as text. These helpers validate a field's exact shape with a
regular expression before converting it, so nothing depends on lenient date
roll-over, on the session time zone or on ANSI casting errors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space the loaders strip from both ends of a field.
SPACE_TAB_CR_LF = " \t\r\n"
SPACE_TAB_CR_LF_IDEOGRAPHIC = " \t\r\n\u3000"


def strip_chars(col: Column, chars: str) -> Column:
    """Remove any of the characters ``chars`` at both ends (``btrim``, no regular expression)."""
    return F.btrim(col, F.lit(chars))


def is_blank(col: Column, chars: str = SPACE_TAB_CR_LF) -> Column:
    """True for null, empty or only-white-space text."""
    return col.isNull() | (strip_chars(col, chars) == "")


def int_or_null(text: Column, signed: bool = True) -> Column:
    """The 32-bit integer written in ``text`` (digits only), or null."""
    pattern = r"^-?[0-9]+\z" if signed else r"^[0-9]+\z"
    return F.when(text.rlike(pattern), text.try_cast("int"))


def long_or_null(text: Column, signed: bool = True) -> Column:
    """The 64-bit integer written in ``text`` (digits only), or null."""
    pattern = r"^-?[0-9]+\z" if signed else r"^[0-9]+\z"
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def strict_timestamp_ntz(text: Column, layout: str) -> Column:
    """Parse ``text`` laid out exactly as ``layout`` into a TIMESTAMP_NTZ.

    ``layout`` uses the letters yyyy MM dd HH mm ss; every other character must
    appear literally. Calendar checks (no month 13, no 30 February, no hour 24)
    happen in ``try_make_timestamp_ntz``; second 60 is refused here. Anything
    else gives null.
    """
    fields = ["yyyy", "MM", "dd", "HH", "mm", "ss"]
    regex, order, i = "^", [], 0
    while i < len(layout):
        for f in fields:
            if layout.startswith(f, i):
                regex += f"([0-9]{{{len(f)}}})"
                order.append(f)
                i += len(f)
                break
        else:
            regex += re.escape(layout[i])
            i += 1
    regex += r"\z"  # unlike $, not before a final line break
    part = {f: F.regexp_extract(text, regex, n + 1).cast("int") for n, f in enumerate(order)}
    made = F.try_make_timestamp_ntz(
        part.get("yyyy", F.lit(1970)), part.get("MM", F.lit(1)), part.get("dd", F.lit(1)),
        part.get("HH", F.lit(0)), part.get("mm", F.lit(0)),
        part.get("ss", F.lit(0)).cast("decimal(16,6)"),
    )
    second_ok = part["ss"] <= 59 if "ss" in part else F.lit(True)
    return F.when(text.rlike(regex) & second_ok, made)


def digits_timestamp_ntz(digits: Column) -> Column:
    """``yyyyMMddHHmmss`` digits (shape already checked) as a TIMESTAMP_NTZ, or null if not a real time."""
    part = [F.substring(digits, start, width).cast("int")
            for start, width in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]
    made = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5].cast("decimal(16,6)"))
    return F.when(part[5] <= 59, made)


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ, whatever the session time zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
