"""Parse a single physical CSV line with any number of fields.

A field that starts with a double quote extends to the next unescaped quote and may contain commas.
Within it, a backslash escapes a quote or a backslash. An unclosed quote consumes the rest of the
line. If text follows the closing quote, the field extends to the next comma and is kept verbatim.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

# Possessive quantifiers never backtrack: linear time and constant stack depth at any field length.
_INSIDE_QUOTES = r'(?:[^"\\]++|\\.?+)*+'
_FIELD = rf'"{_INSIDE_QUOTES}(?:"[^,]*+)?|[^,]*+'
# For lines without backslashes: skips a field's enclosing quote and captures the value.
_UNESCAPED_VALUE = r',(?:"(?=[^"]*+(?:",|"?\z)))?+((?<=")[^"]*+|(?:"[^"]*+")?+[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f"(?s),({_FIELD})"))
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def split_values(line: Column) -> Column:
    """Split a line into unquoted, unescaped field values."""
    values = regexp_extract_all(concat(lit(","), line), lit(_UNESCAPED_VALUE))
    return (
        when(~line.contains('"'), split(line, ","))
        .when(~line.contains("\\"), values)
        .otherwise(transform(split_fields(line), _unquote))
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?\z'
    unescaped = regexp_replace(
        regexp_extract(field, quoted_pattern, 1), r'\\(["\\])', "$1"
    )
    return when(
        field.startswith('"') & field.rlike(quoted_pattern), unescaped
    ).otherwise(field)


def has_unclosed_quote(field: Column) -> Column:
    """Return whether a raw field starts with a quote that is never closed."""
    return field.rlike(rf'(?s)\A"{_INSIDE_QUOTES}\z')
