"""Occupancy, fill bands, nett estimate and crore conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.numeric import half_even, half_up_decimal

# Fill bands on the unrounded occupancy percentage.
FAST_FILLING_FROM = 50.0
HOUSEFULL_FROM = 98.0

# Nett is gross after taxes, estimated as this share of gross.
NETT_SHARE = 0.88
# One crore is ten million rupees.
CRORE = 10_000_000.0
# Crore figures keep 6 places (ten rupees) below this many crores.
NETT_FINE_BELOW = 0.5


def occupancy(sold: Column, seats: Column) -> Column:
    """sold / seats * 100 in that order; 0 without seats. Not rounded."""
    return F.when(seats != 0, F.try_divide(sold, seats) * 100.0).otherwise(F.lit(0.0))


def fast_filling(occ: Column) -> Column:
    return (occ >= FAST_FILLING_FROM) & (occ < HOUSEFULL_FROM)


def housefull(occ: Column) -> Column:
    return occ >= HOUSEFULL_FROM


def published_occupancy(sold: Column, seats: Column) -> Column:
    """Occupancy of a total, rounded to 2 places; 0 without seats."""
    return F.when(seats != 0, half_even(F.try_divide(sold, seats) * 100.0, 2)).otherwise(F.lit(0.0))


def nett_estimate(gross: Column, shows: Column) -> Column:
    """Estimated nett collections in crores.

    0 unless gross and shows are positive. Below half a crore the value keeps
    6 places (half to even); from there it rounds half up to 2 places on its
    decimal value.
    """
    v = (gross * NETT_SHARE) / CRORE
    rounded = F.when(v < NETT_FINE_BELOW, half_even(v, 6)).otherwise(half_up_decimal(v, 2))
    return F.when((gross > 0) & (shows > 0), rounded).otherwise(F.lit(0.0))


def gross_in_crores(gross: Column) -> Column:
    """Rupees in crores to 6 places; null or 0 gives 0, negatives stay negative."""
    return F.when(gross.isNull() | (gross == 0), F.lit(0.0)).otherwise(half_even(gross / CRORE, 6))
