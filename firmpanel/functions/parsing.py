"""Parse strings into dates and numbers.

Spark's casts are more lenient than the register's formats (accepting ``2016-08`` as a date and
``5d`` as a number), so every parser first validates the whole string against a regex. Malformed
input returns null, regardless of the session's ANSI mode and time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# day.month.year; a single-digit day may be padded with one space instead of a zero.
_DOTTED_DATE_PATTERN = (
    r"\A(?: (?=[0-9]\.))?([0-9]{1,2})\.([0-9]{1,2})\.((?!0000)[0-9]{4})\z"
)
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_CODE_PATTERN = r"\A[0-9]{1,9}\z"

_DIGITS_PATTERN = r"[0-9]++(?:_[0-9]++)*+"
_MAGNITUDE_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*"
_HEADCOUNT_PATTERN = rf"(?i)\A{_WHITESPACE_PATTERN}([+-]?(?:{_MAGNITUDE_PATTERN}|infinity|inf|nan)){_WHITESPACE_PATTERN}\z"


def parse_dotted_date(text: Column) -> Column:
    """Parse a date such as ``10.08.2016`` or ``1.8.2016``; return null if invalid."""
    iso_text = F.regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DOTTED_DATE_PATTERN), iso_text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-mm-dd`` format; return null if invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal such as ``007``, ``-7.5`` or ``1e2`` as a double; return null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_code(text: Column) -> Column:
    """Parse a code of one to nine digits as an integer; return null if invalid."""
    return F.when(text.rlike(_CODE_PATTERN), text.try_cast("int"))


def parse_headcount(text: Column) -> Column:
    """Parse a headcount from the source XML; return null if invalid.

    In addition to the :func:`parse_decimal` formats, this accepts surrounding whitespace, ``.5``
    and ``5.``, underscores between digits, and case-insensitive ``nan``, ``inf`` and ``infinity``.
    """
    number_text = F.lower(F.regexp_extract(text, _HEADCOUNT_PATTERN, 1))
    return F.when(number_text.endswith("nan"), float("nan")).when(
        number_text != "", F.replace(number_text, F.lit("_")).try_cast("double")
    )
