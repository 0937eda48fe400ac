"""Field-level parsing of delimited text lines, as column expressions.

These cover the three export formats: plain comma-separated lines whose
amounts use an unquoted decimal comma (so one amount spans two fields), quoted
CSV (a doubled quote inside quotes is one quote) and pipe-delimited lines that
end with a pipe.  Every function returns null for text it cannot read, so the
callers can route such lines to a quarantine instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: A fully quoted CSV field (inner quotes doubled) standing between separators,
#: written without alternation so that long fields cannot exhaust the regex
#: engine's stack.  A quote inside an unquoted field is an ordinary character.
CSV_QUOTED = r'(?:^|(?<=,))"[^"]*+(?:""[^"]*+)*+"(?=,|$)'
#: Options for Spark's CSV parser: double-quote quoting, a doubled quote is one
#: quote, text kept exactly as written.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column, sep: str) -> Column:
    """Fields of a line split on the literal ``sep``; trailing empty fields are kept."""
    return F.split(_col(line), re.escape(sep), -1)


def integer_field(text: str | Column) -> Column:
    """The text as a 64-bit integer, or null when it is not an integer."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def decimal_field(text: str | Column, precision: int, scale: int) -> Column:
    """The text as ``decimal(precision, scale)``, rounded to it, or null when it is not a
    plain decimal number."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def decimal_comma_amount(int_part: str | Column, frac_part: str | Column,
                         scale: int, precision: int = 18) -> Column:
    """An amount written with a decimal comma and therefore split into two
    fields: ``int_part`` (digits, possibly empty, possibly a leading '-') and
    ``frac_part`` (digits).  ``,79`` is 0.79 and ``-,83`` is -0.83.  Longer fractions
    are rounded to ``scale``.  Null when either part is not digits.

    The two parts are glued with a point and checked by one pattern; the
    decimal cast reads an empty integer part as zero."""
    text = F.concat(_col(int_part), F.lit("."), _col(frac_part))
    return F.when(text.rlike(r"^-?[0-9]*\.[0-9]+$"), text.try_cast(f"decimal({precision},{scale})"))


def csv_unquoted_text(line: str | Column) -> Column:
    """The line with every quoted field removed: what remains are the
    separators and the unquoted fields."""
    return F.regexp_replace(_col(line), CSV_QUOTED, "")


def csv_field_count(line: str | Column) -> Column:
    """Number of fields of a quoted CSV line (commas inside quotes do not count)."""
    return F.size(F.split(csv_unquoted_text(line), ",", -1))


def csv_well_formed(line: str | Column) -> Column:
    """True unless a field opens a quote that is not closed at the field's end."""
    return ~csv_unquoted_text(line).rlike('(^|,)"')


def csv_record(line: str | Column, names: list[str] | tuple[str, ...]) -> Column:
    """The first ``len(names)`` fields of a quoted CSV line as a struct of
    text fields, parsed by Spark's CSV reader (an empty field reads as null)."""
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(_col(line), schema, CSV_OPTIONS)


def csv_field_values(record: str, count: str, names: list[str] | tuple[str, ...]) -> list[Column]:
    """Text columns from a ``csv_record`` column and the line's field ``count``:
    a field present but empty is ``""``, a field beyond the end of the line is
    null.  Select the record and the count first, so the parse runs once per line."""
    return [F.when(F.lit(i) < F.col(count), F.coalesce(F.col(record)[n], F.lit(""))).alias(n)
            for i, n in enumerate(names)]


def date_field(text: str | Column, fmt: str = "MM/dd/yyyy", shape: str = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$") -> Column:
    """The text as a date in ``fmt``, or null when it does not have the
    expected ``shape`` or is not a real calendar day."""
    t = _col(text)
    return F.when(t.rlike(shape), F.try_to_date(t, fmt))
