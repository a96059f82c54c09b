"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, translate, trim, when

ColumnOrName = Column | str

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. Columns pass through unchanged."""
    return F.col(col) if isinstance(col, str) else col


def id_as_string(identifier: ColumnOrName) -> Column:
    """Cast a user or channel ID to a decimal string, the only representation comparable across all event types."""
    return as_column(identifier).cast("string")


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a string such as ``-33,875`` or ``-33.875`` as a double, returning null for invalid input."""
    normalized = translate(trim(text), ",", ".")
    return when(normalized.rlike(_DECIMAL_PATTERN), normalized.try_cast("double"))


def coalesce_zero(count: ColumnOrName) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def zero_fill(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces nulls with 0 in the named columns."""
    return {name: coalesce_zero(name) for name in names}


def change_flag(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return 1 if ``value`` differs from ``previous``, or 0 if they are equal or either is null."""
    return when(as_column(value) != as_column(previous), 1).otherwise(0)
