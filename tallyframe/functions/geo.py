"""Column expressions for maps: projection, the state-to-outline join key and colour scaling."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lower,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

# The latitudes, in degrees, along which the rate maps are true to scale.
STANDARD_PARALLELS = (39.0, 45.0)

EARTH_RADIUS_KM = 6371.0


def project_albers(
    lon: Column,
    lat: Column,
    central_lon: Column,
    parallels: tuple[float, float] = STANDARD_PARALLELS,
) -> dict[str, Column]:
    """Compute `x` and `y` using the Albers equal-area conic projection of the unit sphere (Snyder 1987)."""
    south, north = map(math.radians, parallels)
    cone_constant = (math.sin(south) + math.sin(north)) / 2
    albers_c = math.cos(south) ** 2 + 2 * cone_constant * math.sin(south)
    radius = sqrt(albers_c - 2 * cone_constant * sin(radians(lat))) / cone_constant
    angle = cone_constant * radians(lon - central_lon)
    return {"x": radius * sin(angle), "y": -radius * cos(angle)}


def region_key(state_name: Column) -> Column:
    """Lowercase a state name to form the join key for the outlines table."""
    return lower(state_name)


def scale_position(value: Column, half_range: Column, midpoint: float = 0.0) -> Column:
    """Normalize a value to a diverging colour scale that spans `half_range` on either side of `midpoint`.

    0 maps to the low colour, 0.5 to the neutral colour and 1 to the high colour.
    """
    return when(
        value.isNotNull(),
        0.5 + zeroifnull(try_divide(value - midpoint, 2 * half_range)),
    )
