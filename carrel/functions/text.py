"""Tokenizers as column expressions.

White space is the six ASCII characters space, tab, line feed, carriage return,
form feed and vertical tab; runs of them separate tokens and empty tokens are
dropped.  Everything runs inside Spark's code-generated expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of the white-space characters that separate tokens.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"

#: Any character of Unicode general category P (punctuation: connectors, dashes,
#: brackets, quotes and other punctuation).  Symbols such as '$' or '+' are not in it.
PUNCTUATION = "\\p{P}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(text: str | Column) -> Column:
    """Array of raw tokens: split on white-space runs, case and punctuation kept."""
    parts = F.split(_col(text), WHITESPACE_RUN, -1)
    return F.filter(parts, lambda t: t != "")


def normalized_tokens(text: str | Column, min_len: int = 1) -> Column:
    """Array of normalized tokens: lower-cased (full Unicode mapping), every
    punctuation character turned into a space, split on white space, and kept
    when at least ``min_len`` code points long."""
    cleaned = F.regexp_replace(F.lower(_col(text)), PUNCTUATION, " ")
    parts = F.split(cleaned, WHITESPACE_RUN, -1)
    return F.filter(parts, lambda t: F.length(t) >= max(min_len, 1))
