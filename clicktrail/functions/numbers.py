"""Number parsing and the rounded conversion percent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"


def parse_bigint(text: Column) -> Column:
    """Text of an optional sign and digits as bigint; anything else is NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def rounded_percent(n: Column | str, base: Column | str) -> Column:
    """n / base rounded half up to four places, times 100, as a double.

    Computed on integers, ((20000 n + base) div 2 base) / 100, so there is no
    binary rounding noise (7/100 gives 7.0, 23/160 gives 14.38). NULL when the
    base is 0. Exact while 20000 n fits a bigint (n below about 4.6e14).
    """
    n = F.col(n) if isinstance(n, str) else n
    base = F.col(base) if isinstance(base, str) else base
    denom = F.when(base != 0, base * 2)
    return F.call_function("div", n * 20000 + base, denom).cast("double") / 100
