"""Cinema chain families and the blocked-seat adjustment.

PVR, INOX and Cinepolis (the PIC group) hold back a share of seats for
corporate and blocked bookings; their sold and gross figures are reduced by
an estimate of those seats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.numeric import half_even

# Estimated blocked fraction of seats per chain family.
BLOCK_RATES = {"PVR": 0.005, "INOX": 0.0, "CINEPOLIS": 0.0325, "PVR INOX": 0.005}


def chain_family(chain: Column) -> Column:
    """PIC family of a chain text, or null; tests run on the uppercased text in order."""
    u = F.upper(F.coalesce(chain, F.lit("")))
    return (
        F.when(u.contains("CINEPOLIS"), F.lit("CINEPOLIS"))
        .when(u.contains("PVR") & u.contains("INOX"), F.lit("PVR INOX"))
        .when(u.contains("PVR"), F.lit("PVR"))
        .when(u.contains("INOX"), F.lit("INOX"))
    )


def block_rate(family: Column) -> Column:
    """Blocked-seat rate of a family; null for non-PIC chains."""
    expr = None
    for fam, rate in BLOCK_RATES.items():
        cond = family == fam
        expr = F.when(cond, F.lit(rate)) if expr is None else expr.when(cond, F.lit(rate))
    return expr


def block_adjustment(rate: Column, sold: Column, gross: Column, seats: Column) -> tuple[Column, Column]:
    """(sold_adj, gross_adj) after removing ``seats * rate`` blocked seats.

    Applies only when sold, rate and seats are all positive; sold rounds half
    to even and the adjusted gross keeps the group's average price.
    """
    applies = (sold > 0) & rate.isNotNull() & (rate > 0) & (seats > 0)
    adj_sold = F.greatest(F.lit(0.0), F.rint(sold - seats * rate)).cast("long")
    avg_price = gross / sold
    adj_gross = F.greatest(F.lit(0.0), adj_sold * avg_price)
    sold_adj = F.when(applies, adj_sold).otherwise(sold.cast("long"))
    gross_adj = half_even(F.when(applies, adj_gross).otherwise(gross), 2)
    return sold_adj, gross_adj
