"""Parse fields, numbers and timestamps from raw text.

Spark's casts are too permissive for a trip feed ("1f", "0x1p3", "2024", time zone suffixes), so every
cast is guarded by a regex. Unparseable text returns null regardless of ANSI mode. Possessive
quantifiers keep matching time linear on very long malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_DATE = r"(?!0000)\d{4}-\d\d?+-\d\d?+"
_TIME_OF_DAY = r"\d\d?+:\d\d?+:\d\d?+"

INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"
NUMBER_PATTERN = rf"^ *+(?:{_DECIMAL}|(?i:nan|[+-]?inf(?:inity)?)) *+\z"
TIME_PATTERN = rf"^ *+{_DATE}(?:[ T]{_TIME_OF_DAY}(?:\.\d++)?+)?+ *+\z"
STRICT_TIME_PATTERN = rf"^{_DATE} {_TIME_OF_DAY}\z"

# Match a comma and the next field. Capture the contents of a fully quoted field, otherwise the raw field.
_QUOTED_FIELD = r'(?<=")[^"]*+(?:"[^",]*+"[^"]*+)*+(?="(?:,|\z))'
_RAW_FIELD = r'(?<=,)(?:[^,"]++|"[^"]*+"?+)*+'
_FIELD_PATTERN = rf',"?({_QUOTED_FIELD}|{_RAW_FIELD})'


def is_non_blank(text: Column) -> Column:
    """Return true unless the text is null, empty or all spaces."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes, and strip each field's enclosing quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def parse_number(text: Column) -> Column:
    """Parse a decimal (with optional sign and exponent), NaN or infinity as a double."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_time(text: Column, strict: bool = False) -> Column:
    """Parse a date with an optional time of day as a `timestamp_ntz`.

    `strict` requires a date and time separated by one space, with no padding, `T` or fractional seconds.
    """
    pattern = STRICT_TIME_PATTERN if strict else TIME_PATTERN
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def quote_identifier(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
