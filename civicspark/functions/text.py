"""Text cleanup expressions: white space, title case, missing-value tokens, codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a voter-file export uses for a missing value.
NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan"]


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and Unicode spaces too)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_spaces(c: Column) -> Column:
    """Strip, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip(c), r"(?U)\s+", " ")


def title_case(c: Column) -> Column:
    """Capitalise the first letter of every letter run and lower-case the rest.

    A run restarts after any non-letter, so ``o'brien-smith 3rd`` gives ``O'Brien-Smith 3Rd``.
    Every non-letter is followed by a marker and a space, the built-in ``initcap`` (which
    capitalises after spaces) does the casing, and the markers are removed again.
    """
    marked = F.regexp_replace(c, r"(\P{L})", "$1\u0001 ")
    return F.replace(F.initcap(marked), F.lit("\u0001 "), F.lit(""))


def na_to_null(c: Column, tokens: list[str] | None = None) -> Column:
    """Null for the exact missing-value tokens, the text otherwise."""
    return F.when(~c.isin(tokens if tokens is not None else NA_TOKENS), c)


def blank_to_null(c: Column) -> Column:
    """Null for empty or white-space-only text."""
    return F.when(~c.rlike(r"(?U)^\s*$"), c)


def pad_code(c: Column, width: int) -> Column:
    """Strip and left-pad with zeros to ``width``; longer codes are kept whole, never cut."""
    s = strip(c)
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def zip5(c: Column) -> Column:
    """Five-digit ZIP: strip, keep the first five characters, left-pad with zeros.

    Null unless the result is five digits.
    """
    s = F.substr(strip(c), F.lit(1), F.lit(5))
    padded = F.when(F.length(s) < 5, F.lpad(s, 5, "0")).otherwise(s)
    return F.when(padded.rlike(r"^[0-9]{5}$"), padded)


def allowed_upper(c: Column, allowed: list[str]) -> Column:
    """Strip and upper-case; null unless the result is one of ``allowed``."""
    u = F.upper(strip(c))
    return F.when(u.isin(allowed), u)
