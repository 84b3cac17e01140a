"""Column expressions for captured tool output."""

from __future__ import annotations

import string
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the ends of output and lines: Unicode White_Space
# plus the information separators U+001C..U+001F, as Python's str.strip does.
STRIP_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# A line that reports a test summary: decimal digits of any script, one
# space, then one of these outcome words.
SUMMARY_LINE = r"\p{Nd}+ (failed|passed|xfailed|warnings)"


def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII equivalent."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _decimal_digit_map()


def strip_ws(c: Column) -> Column:
    """Remove white space (see STRIP_CLASS) from both ends."""
    # A run of white space is tried once, at its start, and never given back, so
    # long runs inside a text cost linear time.
    return F.regexp_replace(c, rf"^{STRIP_CLASS}++|(?<!{STRIP_CLASS}){STRIP_CLASS}++\z", "")


def ascii_digits(c: Column) -> Column:
    """Replace decimal digits of any script by the ASCII digit of equal value."""
    return F.translate(c, DIGITS_FROM, DIGITS_TO)


def summary_line(stdout: Column, stderr: Column) -> Column:
    """The last line of stdout+stderr that looks like a test summary, stripped.

    The output is stripped, split on LF, and the last line matching
    SUMMARY_LINE anywhere is returned stripped; '' when none matches.
    """
    out = strip_ws(F.concat(F.coalesce(stdout, F.lit("")), F.coalesce(stderr, F.lit(""))))
    hits = F.filter(F.split(out, "\n"), lambda line: line.rlike(SUMMARY_LINE))
    return F.when(F.size(hits) > 0, strip_ws(F.element_at(hits, -1))).otherwise(F.lit(""))


def lower_ascii(c: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def any_lines(c: Column) -> Column:
    """The lines of a text that ends them by CR LF, LF or a lone CR."""
    return F.split(c, "\r\n|\n|\r")
