"""Value conversions for the target schema: doubles, timestamps and text.

The text form is fixed and never depends on other rows or on batching:
integers as plain digits, doubles as their shortest round-trip digits,
decimals with their full scale, booleans as ``True``/``False``, times as
``yyyy-MM-dd HH:mm:ss``.  Every conversion is a native expression chosen
from the input column's type, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text accepted as a number: optional sign, digits with an optional decimal
# point, optional exponent; surrounding white space is ignored.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Text accepted as a date or date-time (ISO 8601, space or T separator).
ISO_DATETIME_TEXT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\s*$"
_TRIM_WS = r"^\s+|\s+$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM_WS, "")


# ---------------------------------------------------------------- doubles --

def normalize_missing(c: Column, dtype: T.DataType | None = None) -> Column:
    """NaN in a floating column becomes NULL; other columns pass through."""
    if dtype is None or isinstance(dtype, _FLOATING):
        return F.when(~F.isnan(c), c)
    return c


def coerce_double(c: Column, dtype: T.DataType) -> Column:
    """Convert a column of any type to double; junk, NaN and NULL give NULL."""
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(NUMERIC_TEXT), _strip_ws(c).try_cast("double"))
    if isinstance(dtype, _FLOATING):
        return normalize_missing(c.cast("double"))
    if isinstance(dtype, (*_INTEGRAL, T.DecimalType, T.BooleanType)):
        return c.cast("double")
    return F.lit(None).cast("double")


# ------------------------------------------------------------- timestamps --

def coerce_timestamp(c: Column, dtype: T.DataType) -> Column:
    """Convert to a zone-less timestamp: dates at midnight, ISO text parsed, junk NULL."""
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return c.cast("timestamp_ntz")
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(ISO_DATETIME_TEXT), _strip_ws(c).try_cast("timestamp_ntz"))
    return F.lit(None).cast("timestamp_ntz")


# ------------------------------------------------------------------- text --

def _plain_double_text(c: Column) -> Column:
    """Shortest round-trip digits in plain notation, at least one decimal."""
    as_decimal = c.cast("string").try_cast("decimal(38,21)").cast("string")
    trimmed = F.regexp_replace(as_decimal, "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def _scientific_double_text(c: Column) -> Column:
    """Mantissa and exponent in the form ``1e-05`` / ``1.25e+16``, from the JVM's digits.

    The shortest of 15, 16 and 17 significant digits that reads back to the
    same value is taken, since the JVM's own text is sometimes a digit longer.
    The mantissa loses trailing zeros and the exponent gets a sign and at
    least two digits.

    Each step names the text before it once.  Otherwise the code that Spark
    generates doubles with every step, and the JVM doesn't compile a method that
    large, which slows down all rows.
    """
    text = c.cast("string")
    for digits in (17, 16, 15):
        shorter = F.format_string(f"%.{digits - 1}e", c)
        text = F.when(shorter.try_cast("double") == c, shorter).otherwise(text)
    text = F.regexp_replace(F.lower(text), r"\.?0+e", "e")
    text = F.regexp_replace(text, "e(?=[0-9])", "e+")
    return F.regexp_replace(text, "(?<=e[+-])(?=[0-9]$)", "0")


def render_double(c: Column) -> Column:
    magnitude = F.abs(c)
    return (
        F.when(F.isnan(c), F.lit(None).cast("string"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        # The JVM writes zero and these numbers plainly itself.
        .when((c == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)), c.cast("string"))
        .when((magnitude >= 1e-4) & (magnitude < 1e16), _plain_double_text(c))
        .otherwise(_scientific_double_text(c))
    )


def render_binary(c: Column) -> Column:
    """16 bytes as identifier text (first three groups byte-swapped); other bytes as lower-case hex."""
    hexed = F.lower(F.hex(c))
    guid = F.regexp_replace(
        hexed,
        r"^(..)(..)(..)(..)(..)(..)(..)(..)(....)(.{12})$",
        "$4$3$2$1-$6$5-$8$7-$9-$10",
    )
    return F.when(F.length(c) == 16, guid).otherwise(hexed)


def render_string(c: Column, dtype: T.DataType) -> Column:
    """Render any column as text in the fixed target format."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, _INTEGRAL):
        return c.cast("string")
    if isinstance(dtype, _FLOATING):
        return render_double(c.cast("double"))
    if isinstance(dtype, T.DecimalType):
        return c.cast("string")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BinaryType):
        return render_binary(c)
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast("string")
    return F.to_json(c)
