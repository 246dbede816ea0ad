"""Column expressions that read one raw CSV line of ``x,y`` text.

All of them are built-in Spark expressions (regular expressions, string
functions, casts), so they run inside whole-stage code generation with no
Python in the loop.

Reading rules
-------------
* A comma separates fields when an even number of double quotes stands before it on
  the line. A field that begins and ends with a double quote loses these two.
* Two or more fields: fields 1 and 2 are the x and y texts (plain layout).
* One field holding a comma: it is split at every comma and items 1 and 2
  are the texts (packed layout).
* A text is a number when, after trimming characters of code 32 or less at
  both ends, it is an optional sign, ASCII digits with an optional decimal
  point (at least one digit) and an optional exponent, and its nearest
  double is finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of code 0 to 32 (spaces, tabs, newlines and other control
# characters) that are trimmed from both ends of a coordinate text.
CONTROL_CHARS = "".join(chr(c) for c in range(33))

# The number grammar: sign, digits with an optional point, optional exponent.
# It ends in \z, as $ would also match before a final line separator.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Most lines: two short decimals, bare or together in one pair of quotes. They are always points.
_SHORT = r"[+-]?[0-9]{1,15}(?:\.[0-9]{1,15})?"
USUAL_LINE = rf'^(?:{_SHORT},{_SHORT}|"{_SHORT},{_SHORT}")\z'

# Reasons a current line yields no point, in the order they are tested.
REASON_EMPTY = "empty"
REASON_MISSING = "missing_value"
REASON_NOT_A_NUMBER = "not_a_number"
REASON_NOT_FINITE = "not_finite"
REASON_OK = "ok"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_quote(line) -> Column:
    return F.instr(_col(line), '"') > 0


def split_fields(line) -> Column:
    """The raw CSV fields of a line as an array, quotes still on.

    A line without a double quote is split at every comma. In others, the parts between
    the quotes lie outside and inside them in turn. While commas of outer parts are marked,
    each quote is written as ``"q`` and each mark as ``"s``, which no part can hold. An
    empty line gives one empty field.
    """
    line = _col(line)
    marked = F.transform(F.split(line, '"'), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit('"s'))).otherwise(part))
    fields = F.transform(F.split(F.array_join(marked, '"q'), '"s'),
                         lambda f: F.replace(f, F.lit('"q'), F.lit('"')))
    return F.when(has_quote(line), fields).otherwise(F.split(line, ","))


def n_fields(line, fields: Column | None = None) -> Column:
    """Number of CSV fields: 0 for an empty line, else separating commas + 1."""
    line = _col(line)
    fields = split_fields(line) if fields is None else fields
    return F.when(line == "", F.lit(0)).otherwise(F.size(fields)).cast("int")


def strip_quotes(field: Column) -> Column:
    """Remove the double quotes at both ends of a field; others are text."""
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(enclosed, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def field(fields: Column, count: Column, index: int) -> Column:
    """Field ``index`` (1-based) of a split line, edge quotes removed; NULL when absent."""
    return F.when(count >= index, strip_quotes(F.element_at(fields, index)))


def strip_control(text) -> Column:
    """Remove leading and trailing characters of code 32 or less."""
    return F.btrim(_col(text), F.lit(CONTROL_CHARS))


def is_number_text(text) -> Column:
    """True when a text fits the number grammar (after trimming); NULL for NULL."""
    return strip_control(text).rlike(NUMBER_PATTERN)


def number_value(text) -> Column:
    """The double a number text stands for; NULL when it is not a finite number."""
    trimmed = strip_control(text)
    value = trimmed.try_cast("double")
    return F.when(
        trimmed.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value
    )


def layout_from_fields(count: Column, f1: Column, f2: Column, packed: Column):
    """``(layout, x_text, y_text)`` from the field count and fields 1 and 2."""
    layout = (
        F.when(count >= 2, F.lit("plain"))
        .when(packed, F.lit("packed"))
        .otherwise(F.lit("none"))
    )
    x_text = F.when(packed, F.substring_index(f1, ",", 1)).otherwise(f1)
    y_text = (
        F.when(count >= 2, f2)
        .when(packed, F.substring_index(F.substring_index(f1, ",", 2), ",", -1))
    )
    return layout, x_text, y_text


def point_reason(line, x_text, y_text) -> Column:
    """Why a line has no point, or 'ok' when it has one."""
    return reason_from_trimmed(_col(line), x_text, y_text,
                               strip_control(x_text), strip_control(y_text))


def reason_from_trimmed(line: Column, x_text: Column, y_text: Column,
                        x_trim: Column, y_trim: Column) -> Column:
    """Like :func:`point_reason`, given the texts already trimmed."""
    x_num = x_trim.rlike(NUMBER_PATTERN)
    y_num = y_trim.rlike(NUMBER_PATTERN)
    x_val = x_trim.try_cast("double")
    y_val = y_trim.try_cast("double")
    inf = F.lit(float("inf"))
    return (
        F.when(strip_control(line) == "", F.lit(REASON_EMPTY))
        .when(
            x_text.isNull() | y_text.isNull() | (x_trim == "") | (y_trim == ""),
            F.lit(REASON_MISSING),
        )
        .when(~(x_num & y_num) | x_val.isNull() | y_val.isNull(), F.lit(REASON_NOT_A_NUMBER))
        .when(~((F.abs(x_val) < inf) & (F.abs(y_val) < inf)), F.lit(REASON_NOT_FINITE))
        .otherwise(F.lit(REASON_OK))
    )


def k_rule(n_points, max_k: int = 2000) -> Column:
    """Cluster count from the point count: 100 under 10,000 points, 500 under
    50,000, else 500 + n div 1000, capped at ``max_k``."""
    n = _col(n_points)
    return (
        F.when(n < 10000, F.lit(100))
        .when(n < 50000, F.lit(500))
        .otherwise(F.least(F.lit(500) + F.floor(n / 1000), F.lit(max_k)))
        .cast("int")
    )


def normalized_zero(c) -> Column:
    """Map -0.0 to 0.0 so that equal doubles hash alike."""
    c = _col(c)
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def trim_control_lower(text) -> Column:
    """Trim characters of code 32 or less at both ends and lower-case ASCII."""
    return F.lower(strip_control(text))
