"""Text-to-number rules for raw string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction: the integer part is the value.
_INT_WITH_FRACTION = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
# Optional sign, a dot and digits only, such as ".5": the value is zero.
_FRACTION_ONLY = r"^[+-]?\.[0-9]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def lenient_int(c: str | Column) -> Column:
    """Parse text to a 32-bit int the way a non-ANSI cast does.

    ``12.7`` gives 12, ``-3.9`` gives -3, ``.5`` gives 0, ``+5`` gives 5; junk such as
    ``NA``, ``1e3``, ``$208,500`` or an empty string, values beyond 32 bits and null give
    null. The rule is built from native expressions, so it neither depends on the
    session's ANSI setting nor leaves generated code.
    """
    s = strip_space(c)
    integer_part = F.regexp_extract(s, _INT_WITH_FRACTION, 1)
    return (
        F.when(s.rlike(_INT_WITH_FRACTION), integer_part.try_cast("int"))
        .when(s.rlike(_FRACTION_ONLY), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def unreadable_int(c: str | Column) -> Column:
    """True when a value is present but :func:`lenient_int` cannot read it."""
    return _col(c).isNotNull() & lenient_int(c).isNull()
