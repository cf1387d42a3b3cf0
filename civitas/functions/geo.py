"""Map projection used for plot-ready location tables.

Miller cylindrical projection (Snyder, Map Projections: A Working Manual, 1987), with the
sphere radius used by common mapping toolkits.  Angles are converted to radians; the
viewport's lower-left corner is the origin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6370997.0


def _miller_m(lat_deg: Column | float) -> Column:
    lat = F.radians(F.lit(lat_deg) if isinstance(lat_deg, float) else lat_deg)
    return F.lit(1.25) * F.log(F.tan(F.lit(math.pi / 4) + F.lit(0.4) * lat))


def miller_x(lon_deg: Column, lon0: float) -> Column:
    return F.lit(EARTH_RADIUS_M) * (F.radians(lon_deg) - F.lit(math.radians(lon0)))


def miller_y(lat_deg: Column, lat0: float) -> Column:
    return F.lit(EARTH_RADIUS_M) * (_miller_m(lat_deg) - _miller_m(float(lat0)))
