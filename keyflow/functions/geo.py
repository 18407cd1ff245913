"""Planar distance in degrees, deliberately not geodesic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """sqrt(dlat^2 + dlon^2) with dlat = lat2 - lat1 and dlon = lon2 - lon1."""
    dlat = lat2 - lat1
    dlon = lon2 - lon1
    return F.sqrt(dlat * dlat + dlon * dlon)
