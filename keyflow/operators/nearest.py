"""The nearest other entity of every entity, exactly, without comparing all pairs.

Entities at one place are each other's nearest. The other places are searched
on a grid: each is compared with the places in its own cell and the eight
around it. Whatever is found within one cell's width is the nearest, since
nothing outside those cells can be nearer. The rest are searched again on a
grid of wider cells. They have nobody within the old width, so only a few of
them fit into a new cell, however many places lie there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.config import discard, run_folder
from keyflow.functions.geo import planar_distance

# The first grid is the widest one without a cell of more than CROWDED places.
CROWDED = 200
# Each grid's cells are so many times as wide as those before.
WIDER = 4
# At this width, in degrees, everything is in one cell. At the finest, places that differ only by rounding may share one.
WIDEST, FINEST = 2.0**10, 2.0**-50

OUTERMOST = 2.0**62

PLACE = ["latitude", "longitude"]


def _cell(width: float, row: int = 0, column: int = 0) -> Column:
    """The cell of a place, or one some rows and columns away."""
    if width >= WIDEST:
        return F.struct(F.lit(0).alias("row"), F.lit(0).alias("column"))
    # Coordinates far beyond any on Earth share the outermost cells.
    north, east = (F.floor(F.greatest(F.lit(-OUTERMOST), F.least(F.lit(OUTERMOST), F.col(c) / width))) for c in PLACE)
    return F.struct((north + row).alias("row"), (east + column).alias("column"))


def _written(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def nearest_others(entities: DataFrame) -> DataFrame:
    """(id, nearest_id, distance) for entities (id, latitude, longitude) with distinct ids.

    Distances are planar, in degrees. Of several at the same distance the
    lowest id counts. A lone entity has neither.
    """
    spark = entities.sparkSession
    entities, _ = _written(entities.select("id", *PLACE), "nearest")
    places, _ = _written(entities.groupBy(*PLACE).agg(F.min("id").alias("first"), F.count("*").alias("n")), "nearest")

    shared = entities.join(places.where("n > 1"), PLACE)
    second = shared.where("id != first").groupBy("first").agg(F.min("id").alias("second"))
    together = shared.join(second, "first").select(
        "id", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("nearest_id"), F.lit(0.0).alias("distance")
    )

    width = WIDEST
    while width > FINEST and (places.groupBy(_cell(width)).count().agg(F.max("count")).first()[0] or 0) > CROWDED:
        width /= WIDER
    others = places.select(F.col("first").alias("nearest_id"), *[F.col(c).alias(f"their_{c}") for c in PLACE], *PLACE)
    waiting, path = _written(places.where("n = 1").select(F.col("first").alias("id"), *PLACE), "nearest")
    found = together
    while True:
        alone = width >= WIDEST
        cells = [_cell(width)] if alone else [_cell(width, r, c) for r in (-1, 0, 1) for c in (-1, 0, 1)]
        around = waiting.select("*", F.explode(F.array(*cells)).alias("cell"))
        met = around.join(others.select("nearest_id", "their_latitude", "their_longitude", _cell(width).alias("cell")), "cell").where("id != nearest_id")
        distance = planar_distance(F.col("latitude"), F.col("longitude"), F.col("their_latitude"), F.col("their_longitude"))
        best = met.groupBy("id").agg(F.min(F.struct(distance.alias("distance"), "nearest_id")).alias("best")).select("id", "best.nearest_id", "best.distance")
        # A little less than the width, since distances are rounded.
        sure, _ = _written(best if alone else best.where(F.col("distance") <= width * 0.999), "nearest")
        found = found.unionByName(sure)
        left, new_path = _written(waiting.join(sure, "id", "left_anti"), "nearest")
        discard(spark, path)
        waiting, path = left, new_path
        if alone or waiting.isEmpty():
            break
        width *= WIDER
    return entities.select("id").join(found, "id", "left").select("id", "nearest_id", "distance")
