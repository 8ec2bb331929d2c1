"""Label normalisation: trim Unicode white space, then fix the case.

Helpers take a column name (or a Column). For names they emit one SQL
expression, which Spark parses in a single call; a plan applies them to
dozens of columns, so this keeps plan construction cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming labels: every code point
# that Python's str.isspace() accepts (tab, line breaks, file/group/record/unit
# separators, space, next line, no-break space and the Unicode space family).
WHITESPACE = (
    "\x09\x0a\x0b\x0c\x0d\x1c\x1d\x1e\x1f \x85\xa0"
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_SQL = "'" + WHITESPACE + "'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def strip_sql(name: str) -> str:
    """SQL text of ``name`` without leading and trailing white space."""
    return f"btrim({ident(name)}, {WHITESPACE_SQL})"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; nulls stay null."""
    if isinstance(c, str):
        return F.expr(strip_sql(c))
    return F.btrim(c, F.lit(WHITESPACE))


def lower_clean(c: Column | str) -> Column:
    """Trimmed, lower-cased text (Unicode rules: É becomes é)."""
    if isinstance(c, str):
        return F.expr(f"lower({strip_sql(c)})")
    return F.lower(strip_ws(c))


def upper_clean(c: Column | str) -> Column:
    """Trimmed, upper-cased text."""
    if isinstance(c, str):
        return F.expr(f"upper({strip_sql(c)})")
    return F.upper(strip_ws(c))
