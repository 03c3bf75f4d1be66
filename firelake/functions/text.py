"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The whitespace characters that Python's str.strip removes (str.isspace), as
# code points: 9-13, 28-31, 32, 133, 160, 5760, 8192-8202, 8232, 8233, 8239,
# 8287, 12288 (tab to carriage return, the information separators, space,
# next line, no-break, ogham, en to hair spaces, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic spaces).
UNICODE_SPACES = "".join(
    chr(c)
    for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760]
    + list(range(8192, 8203))
    + [8232, 8233, 8239, 8287, 12288]
)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break, em, ideographic).

    A character-set trim: no regular expression per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_SPACES))


def normalize_label(col: Column | str) -> Column:
    """Strip outer Unicode whitespace, lowercase by Unicode rules; blank becomes NULL."""
    return F.nullif(F.lower(strip_unicode(col)), F.lit(""))
