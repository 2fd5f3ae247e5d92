"""Geography jobs: store masters, ZIP radius expansion, ZIP validity and geocoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.functions.geo import cosine_miles, haversine_miles
from storelift.functions.location import map_coordinates, postal_code
from storelift.operators import geo, stats, stores
from storelift.tables import Tables

# ------------------------------------------------------------------ SQL fragments


def zip_sql(col: str) -> str:
    """Five-character ZIP of raw text, as the library standardizes it."""
    return (f"lpad(split_part(CASE WHEN regexp_matches({col}, '^[+-]?\\d+\\.0*$') "
            f"THEN regexp_extract({col}, '^[+-]?(\\d+)\\.', 1) ELSE {col} END, '-', 1), 5, '0')")


_STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

STD_STORES_CTE = f"""
banners AS (SELECT DISTINCT regexp_replace(lower({_STRIP.format('store_banner')}), '\\s+', '_', 'g') AS b FROM store_list),
s0 AS (SELECT *, regexp_replace(lower({_STRIP.format('store_banner')}), '\\s+', '_', 'g') AS b,
              lower({_STRIP.format('store_id')}) AS before FROM store_list),
s1 AS (SELECT *, regexp_replace(before, '\\s+', '_', 'g') AS sid FROM s0),
s2 AS (SELECT *, contains(sid, b) AS own,
              EXISTS (SELECT 1 FROM banners x WHERE x.b <> s1.b AND x.b <> '' AND contains(s1.sid, x.b)) AS other
       FROM s1),
std_stores AS (
  SELECT CASE WHEN own THEN sid ELSE b || '_' || sid END AS store_id, before AS store_id_before_banner,
         b AS store_banner,
         regexp_replace(lower({_STRIP.format('store_address')}), '\\s{{2,}}', ' ', 'g') AS store_address,
         city, state, {zip_sql('zipcode')} AS zipcode, latitude, longitude, url
  FROM s2 WHERE own OR NOT other),
stores_d AS (
  SELECT * FROM std_stores QUALIFY row_number() OVER (
    PARTITION BY store_id ORDER BY zipcode IS NULL, latitude IS NULL OR longitude IS NULL, store_banner NULLS FIRST, zipcode NULLS FIRST,
      store_address NULLS FIRST, city NULLS FIRST, state NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, url NULLS FIRST) = 1),
denied AS (SELECT DISTINCT {zip_sql('zipcode')} AS z FROM zip_denylist),
zips AS (SELECT * FROM zip_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

_DIST = ("69.0 * degrees(acos(least(1.0, cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * "
         "cos(radians({a}.longitude - {b}.longitude)) + sin(radians({a}.latitude)) * sin(radians({b}.latitude)))))")


def expansion_sql(max_radius: int | None) -> str:
    placed = "s.latitude + s.longitude + z.latitude + z.longitude IS NOT NULL"
    distance = f"CASE WHEN {placed} THEN {_DIST.format(a='s', b='z')} END"
    near = f"({placed} AND {distance} <= {max_radius})" if max_radius is not None else placed
    return f"""
expansion AS (
  SELECT s.store_id, s.url, s.zipcode, z.zipcode AS zipcode_expanded, coalesce(s.zipcode = z.zipcode, false)
         AS is_original_zipcode,
         {distance} AS distance, CAST(ceil({distance}) AS INTEGER) AS radius,
         z.zipcode NOT IN (SELECT z FROM denied) AS validated
  FROM stores_d s JOIN zip_points z ON s.zipcode = z.zipcode OR {near})"""


# ------------------------------------------------------------------ jobs

def _stores(t: Tables) -> DataFrame:
    return stores.distinct_stores(t.store_list)


def _expansion(t: Tables, max_radius: float = 5.0) -> DataFrame:
    return geo.expand_stores_to_zips(_stores(t), t.zip_points, t.zip_denylist, max_radius)


def standardize_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized store rows (rows whose id names another banner are set aside)."""
    return stores.standardize_stores(Tables(spark, folder).store_list)[0]


STANDARDIZE_STORES_SQL = "WITH " + STD_STORES_CTE.strip() + " SELECT * FROM std_stores"


def rejected_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows whose raw id names another chain's banner."""
    return stores.standardize_stores(Tables(spark, folder).store_list)[1]


def standardize_zipcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Five-character forms of the distinct raw ZIP texts of the store list and the deny-list."""
    t = Tables(spark, folder)
    return stores.standardize_zipcodes(store_list=t.store_list, zip_denylist=t.zip_denylist)


STANDARDIZE_ZIPCODES_SQL = f"""
SELECT DISTINCT 'store_list' AS source, zipcode AS raw_zipcode, {zip_sql('zipcode')} AS zipcode FROM store_list
UNION ALL
SELECT DISTINCT 'zip_denylist', zipcode, {zip_sql('zipcode')} FROM zip_denylist"""


def banner_in_address(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows whose address names their own banner."""
    return stores.banner_in_address(Tables(spark, folder).store_list)


BANNER_IN_ADDRESS_SQL = f"""
SELECT store_id, store_banner, store_address FROM store_list
WHERE store_address IS NOT NULL AND store_banner IS NOT NULL
  AND contains(lower(store_address), lower({_STRIP.format('store_banner')}))"""


def build_store_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per standardized store with home ZIP, county, state, population and validity."""
    t = Tables(spark, folder)
    s = _stores(t).select("store_id", "store_banner", "store_address", "zipcode")
    master = t.zip_points.select(F.col("zipcode").alias("_z"), "county", "state", "population_count")
    out = s.join(master, F.col("zipcode") == F.col("_z"), "left")
    out = geo.flag_valid(out, t.zip_denylist, "zipcode")
    return out.select(
        "store_id", "store_banner", "store_address", "zipcode", "county", "state",
        F.coalesce(F.col("population_count").cast("long"), F.lit(0).cast("long")).alias("population_count"),
        (F.col("validated") & F.col("zipcode").isNotNull()).alias("validated"),
        F.col("_z").isNotNull().alias("in_master"))


BUILD_STORE_CATALOG_SQL = "WITH " + STD_STORES_CTE.strip() + """
SELECT s.store_id, s.store_banner, s.store_address, s.zipcode, z.county, z.state,
       CAST(coalesce(z.population_count, 0) AS BIGINT) AS population_count,
       s.zipcode IS NOT NULL AND s.zipcode NOT IN (SELECT z FROM denied) AS validated,
       z.zipcode IS NOT NULL AS in_master
FROM stores_d s LEFT JOIN zip_points z ON s.zipcode = z.zipcode"""


def expand_stores_to_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Every store matched to the ZIP centroids within five miles plus its home ZIP."""
    return _expansion(Tables(spark, folder))


EXPAND_STORES_TO_ZIPS_SQL = "WITH " + STD_STORES_CTE.strip() + "," + expansion_sql(5) + " SELECT * FROM expansion"


def within_radius(spark: SparkSession, folder: str, r: int = 2, max_radius: int = 10) -> DataFrame:
    """Valid store-ZIP pairs within radius r (two miles), home ZIP always kept."""
    return geo.within_radius(_expansion(Tables(spark, folder)), r, max_radius)


WITHIN_RADIUS_SQL = "WITH " + STD_STORES_CTE.strip() + "," + expansion_sql(5) + (
    " SELECT * FROM expansion WHERE (radius <= 2 OR is_original_zipcode) AND validated")


def expand_by_neighbours(spark: SparkSession, folder: str, radius: int = 2) -> DataFrame:
    """Each store's home ZIP plus the ZIP centroids within two miles of it."""
    t = Tables(spark, folder)
    return geo.expand_by_neighbours(_stores(t), t.zip_points, radius)


EXPAND_BY_NEIGHBOURS_SQL = "WITH " + STD_STORES_CTE.strip() + f""",
homes AS (SELECT DISTINCT s.store_id, s.zipcode FROM stores_d s JOIN zips z ON s.zipcode = z.zipcode),
nb AS (SELECT a.zipcode AS zipcode, b.zipcode AS zipcode_expanded FROM zips a JOIN zips b
       ON a.zipcode <> b.zipcode AND ceil({_DIST.format(a='a', b='b')}) <= 2)
SELECT store_id, zipcode, zipcode AS zipcode_expanded, 0 AS radius FROM homes
UNION ALL
SELECT h.store_id, h.zipcode, nb.zipcode_expanded, 2 FROM homes h JOIN nb ON h.zipcode = nb.zipcode"""


def flag_valid_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Targeted ZIPs of past arm files flagged valid or denied (rows without a ZIP set aside)."""
    t = Tables(spark, folder)
    rows = t.arm_members.filter(F.col("zipcode_expanded").isNotNull()).select(
        "campaign_id", "group_name", "store_id", "zipcode_expanded")
    return geo.flag_valid(rows, t.zip_denylist)


def unzipped_arm_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Arm-file rows without a ZIP: the quarantine of ``flag_valid_zips``."""
    return Tables(spark, folder).arm_members.filter(F.col("zipcode_expanded").isNull())


FLAG_VALID_ZIPS_SQL = f"""
WITH denied AS (SELECT DISTINCT {zip_sql('zipcode')} AS z FROM zip_denylist)
SELECT campaign_id, group_name, store_id, zipcode_expanded, zipcode_expanded NOT IN (SELECT z FROM denied) AS validated
FROM arm_members WHERE zipcode_expanded IS NOT NULL"""


def zip_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Population, city (county) and state of each ZIP targeted by past arm files."""
    t = Tables(spark, folder)
    zips = (t.arm_members.filter(F.col("zipcode_expanded").isNotNull())
            .select(F.col("zipcode_expanded").alias("zipcode")).distinct())
    return geo.zip_attributes(zips, t.zip_points)


ZIP_ATTRIBUTES_SQL = """
WITH z AS (SELECT DISTINCT zipcode_expanded AS zipcode FROM arm_members WHERE zipcode_expanded IS NOT NULL)
SELECT z.zipcode, CAST(coalesce(p.population_count, 0) AS BIGINT) AS population_count, p.county AS city, p.state,
       p.zipcode IS NOT NULL AS in_master
FROM z LEFT JOIN zip_points p ON z.zipcode = p.zipcode"""


def average_population(spark: SparkSession, folder: str) -> DataFrame:
    """Mean population of the ZIPs each store targets, and its mean across the campaign's stores."""
    t = Tables(spark, folder)
    rows = t.arm_members.filter(F.col("zipcode_expanded").isNotNull()).select(
        "campaign_id", "store_id", F.col("zipcode_expanded").alias("zipcode"))
    with_pop = geo.zip_attributes(rows, t.zip_points)
    return stats.average_population(with_pop)


AVERAGE_POPULATION_SQL = """
WITH r AS (SELECT a.campaign_id, a.store_id, coalesce(p.population_count, 0) AS pop
           FROM arm_members a LEFT JOIN zip_points p ON a.zipcode_expanded = p.zipcode
           WHERE a.zipcode_expanded IS NOT NULL),
s AS (SELECT campaign_id, store_id, AVG(pop) AS avg_population FROM r GROUP BY campaign_id, store_id)
SELECT s.*, AVG(avg_population) OVER (PARTITION BY campaign_id) AS mean_across_stores FROM s"""


def parse_location(spark: SparkSession, folder: str) -> DataFrame:
    """Postal code and map coordinates of each geocoder result."""
    hits = Tables(spark, folder).geocode_hits
    lat, lon = map_coordinates(F.col("map_url"))
    return hits.select("store_id", "crawled_at", postal_code(F.col("result_address")).alias("postal_code"),
                       lat.alias("latitude"), lon.alias("longitude"))


PARSE_LOCATION_SQL = """
WITH a AS (SELECT store_id, crawled_at, result_address, map_url, string_split(result_address, ',') AS f,
                  position('@' IN map_url) AS at_pos FROM geocode_hits),
b AS (SELECT *, CASE WHEN len(f) >= 2 THEN f[-2] END AS sl, f[-1] AS last_field,
             CASE WHEN at_pos > 0 THEN string_split(substr(map_url, at_pos + 1), ',') END AS coords FROM a),
c AS (SELECT *, trim(string_split(sl, ' ')[-1]) AS c1, trim(string_split(last_field, ' ')[-1]) AS c2, trim(sl) AS t FROM b)
SELECT store_id, crawled_at,
  CASE WHEN result_address IS NULL OR len(f) < 2 THEN NULL
       WHEN regexp_matches(c1, '\\b[\\d+_-]+\\b') THEN c1
       WHEN regexp_matches(c2, '\\b[\\d+_-]+\\b') THEN c2
       WHEN position(' ' IN t) > 0 THEN trim(substr(t, position(' ' IN t)))
  END AS postal_code,
  TRY_CAST(coords[1] AS DOUBLE) AS latitude, TRY_CAST(coords[2] AS DOUBLE) AS longitude
FROM c"""


GEOCODE_STORES_CTE = STD_STORES_CTE + """,
st AS (SELECT DISTINCT store_id, latitude AS store_latitude, longitude AS store_longitude FROM stores_d),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY crawled_at DESC) AS rk FROM geocode_hits),
a AS (SELECT store_id, crawled_at, result_address, map_url, string_split(result_address, ',') AS f,
             position('@' IN map_url) AS at_pos FROM ranked WHERE rk = 1),
b AS (SELECT *, CASE WHEN len(f) >= 2 THEN f[-2] END AS sl, f[-1] AS last_field,
             CASE WHEN at_pos > 0 THEN string_split(substr(map_url, at_pos + 1), ',') END AS coords FROM a),
c AS (SELECT *, trim(string_split(sl, ' ')[-1]) AS c1, trim(string_split(last_field, ' ')[-1]) AS c2, trim(sl) AS t FROM b),
geo AS (
  SELECT c.store_id,
    CASE WHEN result_address IS NULL OR len(f) < 2 THEN NULL
         WHEN regexp_matches(c1, '\\b[\\d+_-]+\\b') THEN c1
         WHEN regexp_matches(c2, '\\b[\\d+_-]+\\b') THEN c2
         WHEN position(' ' IN t) > 0 THEN trim(substr(t, position(' ' IN t)))
    END AS postal_code,
    TRY_CAST(coords[1] AS DOUBLE) AS geo_latitude, TRY_CAST(coords[2] AS DOUBLE) AS geo_longitude,
    st.store_latitude, st.store_longitude, c.crawled_at
  FROM c JOIN st ON c.store_id = st.store_id)"""

GEOCODE_STORES_SQL = "WITH " + GEOCODE_STORES_CTE.strip() + " SELECT * FROM geo"

DISTANCE_MILES_SQL = "WITH " + GEOCODE_STORES_CTE.strip() + """
SELECT store_id,
  69.0 * degrees(acos(least(1.0, cos(radians(store_latitude)) * cos(radians(geo_latitude))
        * cos(radians(store_longitude - geo_longitude)) + sin(radians(store_latitude)) * sin(radians(geo_latitude)))))
    AS distance,
  2 * 3958.75 * asin(sqrt(pow(sin((radians(geo_latitude) - radians(store_latitude)) / 2), 2)
        + cos(radians(store_latitude)) * cos(radians(geo_latitude))
        * pow(sin((radians(geo_longitude) - radians(store_longitude)) / 2), 2))) AS haversine_miles
FROM geo
WHERE geo_latitude IS NOT NULL AND geo_longitude IS NOT NULL AND store_latitude IS NOT NULL
  AND store_longitude IS NOT NULL"""


def geocode_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Latest geocoder result per standardized store with parsed postal code and coordinates."""
    t = Tables(spark, folder)
    s = (_stores(t).groupBy("store_id")
         .agg(F.min_by(F.struct("latitude", "longitude"), F.struct("latitude", "longitude")).alias("_pos"))
         .select("store_id", F.col("_pos.latitude").alias("store_latitude"),
                 F.col("_pos.longitude").alias("store_longitude")))
    latest = (t.geocode_hits.groupBy("store_id")
              .agg(F.max_by(F.struct("result_address", "map_url", "crawled_at"), "crawled_at").alias("_h"))
              .select("store_id", "_h.*"))
    lat, lon = map_coordinates(F.col("map_url"))
    return latest.join(s, "store_id").select(
        "store_id", postal_code(F.col("result_address")).alias("postal_code"), lat.alias("geo_latitude"),
        lon.alias("geo_longitude"), "store_latitude", "store_longitude", "crawled_at")


def distance_miles(spark: SparkSession, folder: str) -> DataFrame:
    """Miles between each geocoded store position and its store-list position."""
    g = geocode_stores(spark, folder).filter(
        F.col("geo_latitude").isNotNull() & F.col("geo_longitude").isNotNull()
        & F.col("store_latitude").isNotNull() & F.col("store_longitude").isNotNull())
    args = (F.col("store_latitude"), F.col("store_longitude"), F.col("geo_latitude"), F.col("geo_longitude"))
    return g.select("store_id", cosine_miles(*args).alias("distance"), haversine_miles(*args).alias("haversine_miles"))


def geocode_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stores whose latest geocoded US postal code differs from their standardized store-list ZIP.

    These are the store-master rows worth fixing; the distance between the
    two positions is given when all coordinates are known.
    """
    t = Tables(spark, folder)
    homes = _stores(t).groupBy("store_id").agg(F.min("zipcode").alias("zipcode"))
    hits = geocode_stores(spark, folder).filter(F.col("postal_code").rlike(r"^\d{5}(-\d{4})?$"))
    args = (F.col("store_latitude"), F.col("store_longitude"), F.col("geo_latitude"), F.col("geo_longitude"))
    return (hits.join(homes, "store_id")
            .withColumn("geo_zipcode", F.substring("postal_code", 1, 5))
            .filter(F.col("zipcode").isNull() | (F.col("geo_zipcode") != F.col("zipcode")))
            .select("store_id", "zipcode", "geo_zipcode", cosine_miles(*args).alias("distance"), "crawled_at"))
