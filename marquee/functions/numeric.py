"""Rounding and money arithmetic.

Totals must not depend on partition order, so rupee amounts are summed as
whole numbers of ``1 / MONEY_SCALE`` rupee and turned back into doubles only
for output.

Published figures round like Python's ``round``: half to even on the exact
binary value of the double, so 2.675 gives 2.67. Spark's ``round`` and
``bround`` both work on the shortest decimal text and give 2.68.
``format_number`` goes through ``java.text.DecimalFormat``, which rounds the
exact binary value half to even, so it is used for every such figure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is carried as integer ten-thousandths of a rupee.
MONEY_SCALE = 10_000


def half_even(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, half to even on its binary value."""
    return F.regexp_replace(F.format_number(col, places), ",", "").cast("double")


def half_up_decimal(col: Column, places: int) -> Column:
    """Round half up on the double's shortest decimal text (Spark's ``round``)."""
    return F.round(col, places)


def to_money_units(col: Column) -> Column:
    """Rupees as a double -> exact integer money units; null stays null."""
    return F.rint(col * MONEY_SCALE).cast("long")


def from_money_units(col: Column) -> Column:
    """Integer money units -> rupees as the nearest double."""
    return col.cast("double") / MONEY_SCALE


def money(col_units: Column) -> Column:
    """Money units -> rupees rounded to paise, the published gross figure."""
    return half_even(from_money_units(col_units), 2)


def to_count(col: Column) -> Column:
    """Seat counts given as numbers or numeric text; missing values are 0.

    Integral text casts directly; text such as ``"18.0"`` goes through a double.
    """
    via_double = col.try_cast("double").try_cast("bigint")
    return F.coalesce(col.try_cast("bigint"), via_double, F.lit(0).cast("bigint"))


def to_price(col: Column) -> Column:
    """Prices given as numbers or numeric text; missing values are 0."""
    return F.coalesce(col.try_cast("double"), F.lit(0.0))
