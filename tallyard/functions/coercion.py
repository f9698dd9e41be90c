"""Cast and validate values against their declared column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# Spark's casts also accept spaces, plus signs, exponents and partial dates; loads must reject them.
TYPE_PATTERNS = {
    IntegralType: r"\A-?[0-9]++\z",
    DecimalType: r"\A-?[0-9]++(?:\.[0-9]++)?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def cast_from_text(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is malformed or out of range.

    Extra decimal places are rounded half away from zero.
    """
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return F.when(text.rlike(pattern), text.try_cast(data_type))
    raise TypeError(f"No text form is defined for {data_type.simpleString()}")


def trimmed_length(text: Column | str) -> Column:
    """Return the length used for max-length checks: code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def overflows(number: Column, data_type: DataType) -> Column:
    """Check whether a non-null number overflows ``data_type`` after rounding to its scale."""
    return number.isNotNull() & number.try_cast(data_type).isNull()
