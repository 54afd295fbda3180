"""Column expressions for parsing raw lines and fields, and for formatting CSV records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, which is what (?U)\s matches.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers in CSV and ARFF.
CSV_MISSING = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")
ARFF_MISSING = "?"

# The CSV markers, plus those written by spreadsheets, DataFrame libraries and C runtimes.
DEFAULT_MISSING = (
    *CSV_MISSING,
    *("n/a", "#N/A", "#N/A N/A", "#NA", "<NA>"),
    *("-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_CSV_FIELD_PATTERN = r'\s*+("(?:[^"]++|"")*+"|(?:\s*+[^",\s]++)*+)\s*+'


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or all whitespace."""
    return ~text.rlike(r"(?U)\S")


def strip_outer_quotes(text: Column) -> Column:
    """Strip all leading and trailing single and double quotes."""
    return F.btrim(text, F.lit("'\""))


def is_integer(text: Column) -> Column:
    """Check whether the text consists of digits with an optional sign."""
    return text.rlike(_INTEGER_PATTERN)


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number. Unlike a cast, rejects ``NaN`` and ``12d``."""
    return text.rlike(_DECIMAL_PATTERN)


def is_infinity(text: Column) -> Column:
    """Check whether the text is ``inf`` or ``infinity``, ignoring case, with an optional sign."""
    return text.rlike(r"(?i)\A[+-]?inf(?:inity)?\z")


def is_boolean(text: Column) -> Column:
    """Check whether the text is ``true`` or ``false``, ignoring case."""
    return F.lower(text).isin("true", "false")


def to_decimal(text: Column) -> Column:
    """Parse the text as a double, returning null if it is not a decimal number."""
    return F.when(is_decimal(text), text.try_cast("double"))


def to_flag(text: Column) -> Column:
    """Parse ``true``/``1`` and ``false``/``0`` as booleans, ignoring case; otherwise null."""
    lowercased = F.lower(text)
    return F.when(lowercased.isin("true", "1"), True).when(
        lowercased.isin("false", "0"), False
    )


def arff_fields(line: Column) -> Column:
    """Split an ARFF row at every comma, then trim each field and strip its outer quotes."""
    fields = F.split(line, ",")
    cleaned = F.transform(
        fields, lambda field: strip_outer_quotes(trim_whitespace(field))
    )
    return F.when(line.rlike(r"""(?U)[\s'"]"""), cleaned).otherwise(fields)


def csv_fields(line: Column, trim: bool = True) -> Column:
    """Parse a single-line CSV record into fields, returning null if its quoting is malformed.

    Whitespace around a field is always stripped; inside quotes, only if ``trim`` is set.

    Spark's ``from_csv`` needs the column count up front and pads or truncates rows to fit it. Here
    the column count varies between files, and rows with the wrong count must be detected.
    """

    def unquote(field: Column) -> Column:
        inner_text = F.regexp_extract(field, r'(?s)"(.*)"', 1)
        text = F.replace(inner_text, F.lit('""'), F.lit('"'))
        return F.when(
            field.startswith('"'), trim_whitespace(text) if trim else text
        ).otherwise(field)

    terminated = F.concat(line, F.lit(","))
    quoted_fields = F.when(
        terminated.rlike(rf"(?U)\A(?:{_CSV_FIELD_PATTERN},)++\z"),
        F.regexp_extract_all(terminated, F.lit(rf"(?U)\G{_CSV_FIELD_PATTERN},"), 1),
    )
    needs_cleaning = line.rlike(r'(?U)[\s"]')
    return F.when(needs_cleaning, F.transform(quoted_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def csv_line(fields: Column) -> Column:
    """Join string fields into one CSV record, quoting those that would not round-trip otherwise."""

    def escape(field: Column) -> Column:
        escaped = F.replace(field, F.lit('"'), F.lit('""'))
        quoted_field = F.concat(F.lit('"'), escaped, F.lit('"'))
        return F.when(field.rlike(r'(?U)[\s",\ufeff]|\A\z'), quoted_field).otherwise(
            field
        )

    # Printable ASCII other than space, double quote and comma needs no quoting.
    is_plain = F.array_join(fields, "").rlike(r"\A[!#-+\--~]++\z")
    return F.array_join(
        F.when(is_plain, fields).otherwise(F.transform(fields, escape)), ","
    )
