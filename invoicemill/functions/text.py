"""Column expressions for normalizing, hashing and concatenating strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    octet_length,
    pandas_udf,
    sha2,
    trim,
    unhex,
    when,
)

from invoicemill.functions import ColumnOrName


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC. Apply it to distinct values to limit pandas UDF overhead."""
    return pandas_udf(lambda texts: texts.str.normalize("NFC"), "string")(text)


def digest(columns: Sequence[str]) -> Column:
    """Hash string columns with SHA-256, prefixing their lengths to distinguish null from empty."""
    lengths = (coalesce(octet_length(name), lit(-1)).cast("string") for name in columns)
    return unhex(sha2(concat_ws(",", *lengths, *columns), 256))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
