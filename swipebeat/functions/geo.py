"""Great-circle distance and travel speed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, degrees, radians, sin, sqrt, try_divide

# Nautical miles per degree, statute miles per nautical mile and kilometres per statute mile.
KM_PER_DEGREE = 60 * 1.1515 * 1.609344


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in km between two points given in degrees.

    The result is 0 for identical points and null if any coordinate is null. The haversine formula
    stays accurate for nearby points and never produces NaN.
    """
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    central_angle = 2 * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
    return degrees(central_angle) * KM_PER_DEGREE


def travel_speed(distance_km: Column, seconds: Column, prev_seconds: Column) -> Column:
    """Return the speed in km/s between two timestamps in either order; null if they are equal."""
    return try_divide(distance_km, F.abs(seconds - prev_seconds))
