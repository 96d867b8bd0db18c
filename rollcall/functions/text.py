"""String expressions shared by the jobs.

Every helper returns a Column built from Spark's own functions, so it runs inside
whole-stage code generation and can also be used inside higher-order lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: every code point for which str.isspace() is true.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# One CSV field after its comma: a double-quoted field with doubled inner quotes, or a run of non-commas.
# Possessive quantifiers keep the match from backtracking, however long a quoted field is.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (tabs and Unicode spaces included), as str.strip() does."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def name_key(c: Column | str) -> Column:
    """Key the enrichment joins names on: stripped and upper-cased."""
    return F.upper(strip(c))


def match_key(c: Column | str) -> Column:
    """SQL-style text comparison: case-insensitive, trailing spaces ignored.

    The source database compares strings without case and ignores trailing spaces,
    but leading spaces and accents still count.
    """
    return F.lower(F.rtrim(col_of(c)))


def tracked_value(c: Column | str) -> Column:
    """Comparison form of a tracked dimension attribute: NULL equals ''."""
    return F.lower(F.rtrim(F.coalesce(col_of(c), F.lit(""))))


def is_blank(c: Column | str) -> Column:
    """True for NULL or white-space-only text."""
    c = col_of(c)
    return c.isNull() | (strip(c) == F.lit(""))


def csv_fields(line: Column | str) -> Column:
    """Split one CSV record into an array of unquoted fields.

    Quoted fields keep their commas and have doubled quotes collapsed, as RFC 4180
    readers do; an empty line gives one empty field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), col_of(line)), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, _unquote)


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(f)


def field(fields: Column, idx: Column | int) -> Column:
    """1-based field access that yields NULL when the record is too short."""
    i = F.lit(idx) if isinstance(idx, int) else idx
    return F.when(i > 0, F.get(fields, i - 1))
