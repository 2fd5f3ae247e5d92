"""Radius joins of stores and ZIP centroids, ZIP validity and attributes.

The radius join never forms a cross product: both sides are placed on a grid
of cells ``r/69`` degrees tall and wide. Each store is copied into the cells
its search box covers (widened in longitude by 1/cos of the box's most
poleward latitude, wrapping at ±180°), the sides are equi-joined on the cell
and the exact distance is applied afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelift.functions.geo import MILES_PER_DEGREE, cosine_miles
from storelift.functions.text import standard_zip


def _cells(lon_cells: int, cell_deg: float):
    def y_of(lat):
        return F.floor(lat / F.lit(cell_deg)).cast("long")

    def x_of(lon):
        return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(cell_deg)).cast("long"), F.lit(lon_cells))

    return y_of, x_of


def pairs_within(left: DataFrame, right: DataFrame, radius_miles: float,
                 left_pos: tuple[str, str] = ("latitude", "longitude"),
                 right_pos: tuple[str, str] = ("z_latitude", "z_longitude")) -> DataFrame:
    """All (left, right) row pairs whose cosine-formula distance is at most ``radius_miles``.

    Adds ``distance``. Rows with null coordinates never pair.
    """
    # Cells are at least as wide as the radius, and a whole number of them goes round the globe.
    lon_cells = max(1, math.floor(360.0 * MILES_PER_DEGREE / max(radius_miles, 0.1)))
    cell_deg = 360.0 / lon_cells
    y_of, x_of = _cells(lon_cells, cell_deg)
    llat, llon = F.col(left_pos[0]), F.col(left_pos[1])
    rlat, rlon = F.col(right_pos[0]), F.col(right_pos[1])
    known_left = left.filter(llat.isNotNull() & llon.isNotNull())
    known_right = right.filter(rlat.isNotNull() & rlon.isNotNull())
    pole = F.least(F.lit(90.0), F.abs(llat) + F.lit(cell_deg))
    # Longitude half-width of the search box, with a 1% margin; all cells near a pole.
    half = F.when(pole >= F.lit(89.0), F.lit(360.0)).otherwise(
        F.lit(1.01 * cell_deg) / F.cos(F.radians(pole)))
    x_lo = F.floor((llon - half + F.lit(180.0)) / F.lit(cell_deg)).cast("long")
    x_hi = F.floor((llon + half + F.lit(180.0)) / F.lit(cell_deg)).cast("long")
    x_span = F.when(half >= F.lit(180.0), F.sequence(F.lit(0).cast("long"), F.lit(lon_cells - 1).cast("long"))).otherwise(
        F.array_distinct(F.transform(F.sequence(x_lo, x_hi), lambda x: F.pmod(x, F.lit(lon_cells)))))
    y_span = F.sequence(y_of(llat - F.lit(cell_deg)), y_of(llat + F.lit(cell_deg)))
    left_cells = (known_left.withColumn("_cy", F.explode(y_span)).withColumn("_cx", F.explode(x_span)))
    right_cells = known_right.withColumn("_cy", y_of(rlat)).withColumn("_cx", x_of(rlon))
    joined = left_cells.join(right_cells, ["_cy", "_cx"]).drop("_cy", "_cx")
    dist = cosine_miles(llat, llon, rlat, rlon)
    return joined.withColumn("distance", dist).filter(F.col("distance") <= F.lit(float(radius_miles)))


def denied_zips(denylist: DataFrame) -> DataFrame:
    """Distinct padded deny-list codes."""
    return denylist.select(standard_zip("zipcode").alias("_denied")).distinct()


def flag_valid(df: DataFrame, denylist: DataFrame, zip_col: str = "zipcode_expanded") -> DataFrame:
    """Add ``validated``: false when the ZIP is on the deny-list, else true."""
    denied = F.broadcast(denied_zips(denylist))
    return (df.join(denied, F.col(zip_col) == F.col("_denied"), "left")
            .withColumn("validated", F.col("_denied").isNull()).drop("_denied"))


def zip_positions(zip_points: DataFrame) -> DataFrame:
    """Every ZIP with its coordinates, null where unknown, columns renamed for joining."""
    return zip_points.select(F.col("zipcode").alias("zipcode_expanded"), F.col("latitude").alias("z_latitude"),
                             F.col("longitude").alias("z_longitude"))


def zip_centroids(zip_points: DataFrame) -> DataFrame:
    """ZIPs with known coordinates."""
    return zip_positions(zip_points.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def expand_stores_to_zips(stores: DataFrame, zip_points: DataFrame, denylist: DataFrame,
                          max_radius: float = 5.0) -> DataFrame:
    """Store × ZIP pairs within ``max_radius`` miles plus each store's home ZIP at any distance.

    ``stores`` are standardized (store_id, url, zipcode, latitude, longitude).
    No pair appears twice: the home ZIP comes only from its own equi-join. It is
    kept with a null distance when the store's or the ZIP's position is unknown.
    """
    s = stores.select("store_id", "url", "zipcode", "latitude", "longitude")
    near = (pairs_within(s, zip_centroids(zip_points), max_radius)
            .filter(F.col("zipcode").isNull() | (F.col("zipcode_expanded") != F.col("zipcode"))))
    zips = zip_positions(zip_points)
    home = (s.join(zips, s["zipcode"] == zips["zipcode_expanded"])
            .withColumn("distance", cosine_miles(F.col("latitude"), F.col("longitude"), F.col("z_latitude"),
                                                 F.col("z_longitude"))))
    cols = ["store_id", "url", "zipcode", "zipcode_expanded", "distance"]
    both = near.select(*cols).unionByName(home.select(*cols))
    out = (both.withColumn("is_original_zipcode", F.coalesce(F.col("zipcode") == F.col("zipcode_expanded"),
                                                            F.lit(False)))
           .withColumn("radius", F.ceil("distance").cast("int")))
    return flag_valid(out, denylist).select("store_id", "url", "zipcode", "zipcode_expanded", "is_original_zipcode",
                                            "distance", "radius", "validated")


def within_radius(expansion: DataFrame, r: float = 2, max_radius: float = 10) -> DataFrame:
    """Valid pairs inside radius ``r``, always keeping the home ZIP.

    A missing ``is_original_zipcode`` is derived from the two ZIP columns
    (false without them); a missing ``validated`` counts as true.
    """
    if r > max_radius:
        raise ValueError(f"radius {r} is above the maximum {max_radius}")
    if "is_original_zipcode" not in expansion.columns:
        home = (F.coalesce(F.col("zipcode") == F.col("zipcode_expanded"), F.lit(False))
                if {"zipcode", "zipcode_expanded"} <= set(expansion.columns) else F.lit(False))
        expansion = expansion.withColumn("is_original_zipcode", home)
    if "validated" not in expansion.columns:
        expansion = expansion.withColumn("validated", F.lit(True))
    return expansion.filter(((F.col("radius") <= r) | F.col("is_original_zipcode")) & F.col("validated"))


def expand_by_neighbours(stores: DataFrame, zip_points: DataFrame, radius: int = 2) -> DataFrame:
    """Each store's home ZIP (radius 0) plus neighbouring ZIPs within ``radius`` miles (radius ``radius``)."""
    zips = zip_centroids(zip_points)
    home_zips = zips.select(F.col("zipcode_expanded").alias("zipcode"), F.col("z_latitude").alias("latitude"),
                            F.col("z_longitude").alias("longitude"))
    neighbours = (pairs_within(home_zips, zips, float(radius))
                  .filter(F.col("zipcode") != F.col("zipcode_expanded"))
                  .select("zipcode", "zipcode_expanded"))
    s = stores.select("store_id", "zipcode").distinct().join(home_zips.select("zipcode"), "zipcode")
    own = s.select("store_id", "zipcode", F.col("zipcode").alias("zipcode_expanded"), F.lit(0).alias("radius"))
    near = s.join(neighbours, "zipcode").select("store_id", "zipcode", "zipcode_expanded", F.lit(radius).alias("radius"))
    return own.unionByName(near)


def zip_attributes(zips: DataFrame, zip_points: DataFrame, zip_col: str = "zipcode") -> DataFrame:
    """Population (0 when unknown), city (the county, deliberately), state and whether the ZIP is known."""
    master = zip_points.select(F.col("zipcode").alias("_z"), "population_count", "county", "state")
    return (zips.join(master, F.col(zip_col) == F.col("_z"), "left")
            .select(*zips.columns,
                    F.coalesce(F.col("population_count").cast("long"), F.lit(0).cast("long")).alias("population_count"),
                    F.col("county").alias("city"), "state", F.col("_z").isNotNull().alias("in_master")))
