"""States to regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import utrim

# States and union territories of each region, title-cased as matched.
# NCR is not a state: its title case "Ncr" matches nothing and maps to Other.
NORTH_STATES = (
    "Delhi", "Uttar Pradesh", "Haryana", "Punjab", "Rajasthan", "Madhya Pradesh", "Chhattisgarh",
    "Bihar", "Jharkhand", "Uttarakhand", "Himachal Pradesh", "Jammu And Kashmir", "Jammu & Kashmir",
    "Chandigarh", "Ladakh",
)
SOUTH_STATES = ("Tamil Nadu", "Karnataka", "Kerala", "Telangana", "Andhra Pradesh", "Puducherry", "Lakshadweep")
WEST_STATES = ("Maharashtra", "Gujarat", "Goa", "Daman And Diu", "Dadra And Nagar Haveli And Daman And Diu")
EAST_STATES = (
    "West Bengal", "Odisha", "Assam", "Meghalaya", "Nagaland", "Manipur", "Tripura", "Mizoram",
    "Arunachal Pradesh", "Sikkim", "Andaman And Nicobar",
)

REGIONS = (("North", NORTH_STATES), ("South", SOUTH_STATES), ("West", WEST_STATES), ("East", EAST_STATES))


def state_region(state: Column) -> Column:
    """North, South, West, East or Other for a state text.

    The text is trimmed and compared without regard to case, which equals
    title-casing it and comparing with the names above.
    """
    key = F.lower(utrim(F.coalesce(state, F.lit(""))))
    expr = None
    for region, states in REGIONS:
        cond = key.isin(*[s.lower() for s in states])
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit("Other"))
