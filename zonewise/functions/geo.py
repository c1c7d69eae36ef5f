"""Great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewise.functions.cleansing import ColumnOrName, _col

# Mean Earth radius in kilometres used by the haversine formula.
EARTH_RADIUS_KM = 6371.0
KM_PER_MILE = 1.609344


def great_circle_km(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName) -> Column:
    """Haversine distance in km between two points given in degrees.

    A rounding overshoot of the haversine term above 1 is clamped to 1, so
    antipodes give 6371*pi instead of NaN. NULL coordinates give NULL and NaN
    coordinates NaN.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    clamped = F.when(~F.isnan(a) & (a > 1), F.lit(1.0)).otherwise(a)
    return F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_KM)
