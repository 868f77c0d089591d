"""Column expressions for turning raw text into numbers and labels.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation on the executors. None raises on bad input: under ANSI mode a plain
``CAST`` of ``' '`` to double fails the job, so the numeric cast is a strict pattern
check followed by ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed around numeric text: space, tab, LF, VT, FF, CR.
_ASCII_SPACE_EDGES = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"
# A plain decimal number: optional sign, digits with an optional point and fraction,
# optional exponent. A fraction alone (``.5``) is not a number.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_double(c: str | Column) -> Column:
    """Text to double: a decimal number gives its value, ``'NaN'`` gives NaN, else NULL.

    White space around the text is ignored. Thousands separators, repeated points,
    Unicode minus signs, ``Infinity`` and free text all give NULL rather than an error.
    """
    trimmed = F.regexp_replace(_col(c).cast("string"), _ASCII_SPACE_EDGES, "")
    return (
        F.when(trimmed == F.lit("NaN"), F.lit(float("nan")))
        .when(trimmed.rlike(_DECIMAL_TEXT), trimmed.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def binary_label(c: str | Column, positive: str) -> Column:
    """1 where the value equals ``positive`` exactly, 0 otherwise (NULL included)."""
    return F.when(_col(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def indicator(c: str | Column, positive: str) -> Column:
    """1.0 where the value equals ``positive``, 0.0 for other values, NULL stays NULL."""
    return (_col(c) == F.lit(positive)).cast("double")


def is_missing(c: str | Column, floating: bool) -> Column:
    """NULL, or NaN for a floating column."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()
