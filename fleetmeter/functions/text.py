"""Text cleaning. The rules are SQL fragments because the staging view is stored as SQL text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property; Spark's built-in trim() only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_SQL = (
    "'" + "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE) + "'"
)

# List characters explicitly: Java regex matches them with a bitmap lookup, three times as fast as range checks.
_INVALID_COMPANY_CHARS_PATTERN = f"[^{string.ascii_letters}{string.digits} ]"


def _starts_with_visible_ascii_sql(column: str) -> str:
    return f"({column} >= '!' AND {column} < '~')"


def trim_sql(column: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace.

    btrim() with a character set decodes the whole string, so it is skipped for values that begin and end
    with visible ASCII, which covers nearly all of them.
    """
    ends_with_visible_ascii = (
        f"substring(CAST({column} AS BINARY), -1) BETWEEN X'21' AND X'7E'"
    )
    return f"IF({_starts_with_visible_ascii_sql(column)} AND {ends_with_visible_ascii}, {column}, btrim({column}, {_WHITE_SPACE_SQL}))"


def has_text_sql(column: str) -> str:
    """Build SQL that checks whether the column contains non-whitespace text. Null input yields null."""
    return f"({_starts_with_visible_ascii_sql(column)} OR btrim({column}, {_WHITE_SPACE_SQL}) <> '')"


def normalize_company_name_sql(column: str) -> str:
    """Build SQL that normalizes a company name: trim, keep only ASCII letters, digits and spaces, and uppercase."""
    return f"upper(regexp_replace({trim_sql(column)}, '{_INVALID_COMPANY_CHARS_PATTERN}', ''))"


def string_literal_sql(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.expr(trim_sql(column))


def has_text(column: str) -> Column:
    """Check whether the column contains non-whitespace text. Null input yields null."""
    return F.expr(has_text_sql(column))
