"""Text expressions: e-mail normalisation, decimal parsing, SQL literals, previews."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property, stripped from both ends of
# an e-mail before it is lower-cased.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Plain decimal text: optional minus, digits, optional point with one or two digits.
# The end is \z: $ would also match before a final line break.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def strip_white_space(c: Column) -> Column:
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def normalize_email(c: Column) -> Column:
    """Trim white space at both ends, then lower-case (Unicode default mapping)."""
    return F.lower(strip_white_space(c))


def parse_decimal_text(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Value of plain decimal text, NULL when NULL, malformed or out of range."""
    return F.when(
        c.rlike(DECIMAL_TEXT), c.try_cast(T.DecimalType(precision, scale))
    )


def is_decimal_text(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """True when ``c`` is well-formed decimal text that fits; NULL for NULL."""
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        parse_decimal_text(c, precision, scale).isNotNull()
    )


def full_name(first: str, last: str) -> Column:
    """``first last`` joined by one blank; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def mask_preview(c: Column, width: int) -> Column:
    """The first ``width`` characters followed by ``...``; NULL stays NULL."""
    return F.concat(F.substring(c, 1, width), F.lit("..."))


def _quoted(c: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))


def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """Render a value as a SQL literal: NULL, digits, true/false or quoted text.

    Timestamps are written ``YYYY-MM-DD HH:MM:SS.ffffff`` in the session zone,
    which jobs pin to UTC; text keeps every character and doubles quotes.
    """
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
                          T.FloatType, T.DoubleType)):
        text = c.cast("string")
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("true")).otherwise(F.lit("false"))
    elif isinstance(dtype, T.DateType):
        text = _quoted(F.date_format(c, "yyyy-MM-dd"))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = _quoted(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    elif isinstance(dtype, T.BinaryType):
        text = _quoted(F.concat(F.lit("\\x"), F.lower(F.hex(c))))
    else:
        text = _quoted(c.cast("string"))
    return F.coalesce(text, F.lit("NULL"))


def insert_statement(df: DataFrame, table: str) -> Column:
    """``INSERT INTO t (cols) VALUES (values);`` for every row of ``df``."""
    cols = ", ".join(f.name for f in df.schema.fields)
    values = F.concat_ws(", ", *[sql_literal(F.col(f.name), f.dataType) for f in df.schema.fields])
    return F.concat(F.lit(f"INSERT INTO {table} ({cols}) VALUES ("), values, F.lit(");"))


def utc(ts: _dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time, independent of the session zone."""
    return F.lit(ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def ntz(ts: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (no zone)."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
