"""Jobs behind the county map: boundary selection, name matching, values, labels.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame.  ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgframe.functions.states import STATES
from ghgframe.operators import geo, location, regional
from ghgframe.plans.emitters import EMITTER_ROWS_SQL, WS, emitter_rows
from ghgframe.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    rows = emitter_rows(spark, data_dir)
    shapes = read_table(spark, data_dir, "county_shapes")
    return rows, shapes


def _counties(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("county").isNotNull()).select("state", "county").distinct()


def county_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's county keys matched to boundary geoids by name containment."""
    rows, shapes = _inputs(spark, data_dir)
    return geo.match_counties(_counties(rows), shapes)


# SQL pieces: state code to FIPS, collapsed boundary names and the matches.
FIPS_SQL = "fips(code, fp) AS (VALUES " + ", ".join(f"('{c}', '{f}')" for c, _, f in STATES) + ")"
MATCHES_SQL = EMITTER_ROWS_SQL + f""",
{FIPS_SQL},
c AS (SELECT DISTINCT state, ckey AS county FROM rows WHERE ckey IS NOT NULL),
b AS (SELECT statefp, upper(name) AS name, min(pos) AS pos, arg_max(geoid, pos) AS geoid
      FROM county_shapes GROUP BY 1, 2),
hit AS (SELECT c.state, c.county, arg_min(b.geoid, b.pos) AS geoid
        FROM c JOIN fips ON fips.code = upper(regexp_replace(c.state, '^{WS}+|{WS}+$', '', 'g'))
        JOIN b ON b.statefp = fips.fp
         AND (contains(c.county, b.name) OR contains(b.name, c.county))
        GROUP BY 1, 2),
m AS (SELECT c.state, c.county, hit.geoid FROM c LEFT JOIN hit USING (state, county)),
totals AS (SELECT state, ckey AS county, coalesce(sum(em), 0) AS total_emissions,
                  count(DISTINCT facility_id) AS n_facility_ids
           FROM rows WHERE ckey IS NOT NULL GROUP BY 1, 2),
shown AS (SELECT * FROM county_shapes WHERE statefp IN (
            SELECT fp FROM fips WHERE code IN (
              SELECT upper(regexp_replace(state, '^{WS}+|{WS}+$', '', 'g')) FROM rows))),
per_geoid AS (SELECT m.geoid, arg_max(t.total_emissions, m.county) AS emissions
              FROM m JOIN totals t USING (state, county) WHERE m.geoid IS NOT NULL GROUP BY 1),
vals AS (SELECT s.pos, s.statefp, s.geoid, s.name, coalesce(p.emissions, 0.0) AS emissions,
                s.geometry
         FROM shown s LEFT JOIN per_geoid p USING (geoid))
"""

COUNTY_MATCH_SQL = MATCHES_SQL + "SELECT state, county, geoid FROM m"


def county_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary of an emitting state with its matched county total, else 0."""
    rows, shapes = _inputs(spark, data_dir)
    matches = geo.match_counties(_counties(rows), shapes)
    totals = regional.county_statistics(rows)
    return geo.map_values(shapes, matches, totals, rows.select("state"))


COUNTY_MAP_VALUES_SQL = MATCHES_SQL + "SELECT pos, statefp, geoid, name, emissions FROM vals"


def county_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted planar centroid of each boundary with emissions above 0."""
    shapes = read_table(spark, data_dir, "county_shapes")
    values = county_map_values(spark, data_dir).where(F.col("emissions") > 0)
    shaped = values.join(shapes.select("pos", "geometry"), "pos")
    c = geo.planar_centroid(F.col("geometry"))
    return shaped.select("pos", "geoid", "name", c["x"].alias("x"), c["y"].alias("y"))


def county_emission_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emissions per unit of planar area for each boundary of every emitting state."""
    shapes = read_table(spark, data_dir, "county_shapes")
    values = county_map_values(spark, data_dir).join(shapes.select("pos", "geometry"), "pos")
    area = geo.planar_area(F.col("geometry"))
    return (values.select("pos", "geoid", area.alias("area"), "emissions")
            .withColumn("intensity", F.when(F.col("area") != 0,
                                            F.col("emissions") / F.col("area"))))


def state_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """County boundaries of each state present in the emitter rows."""
    return geo.state_boundaries(read_table(spark, data_dir, "emitter_sector"),
                                read_table(spark, data_dir, "county_shapes"))


STATE_BOUNDARIES_SQL = f"""
WITH {FIPS_SQL},
st AS (SELECT DISTINCT upper(regexp_replace(state, '^{WS}+|{WS}+$', '', 'g')) AS state
       FROM emitter_sector)
SELECT st.state, s.pos, s.statefp, s.geoid, s.name, s.geometry
FROM county_shapes s JOIN fips ON fips.fp = s.statefp JOIN st ON st.state = fips.code
"""


def unmatched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emitting counties that match no boundary, with the emissions the map leaves out."""
    rows, shapes = _inputs(spark, data_dir)
    matches = geo.match_counties(_counties(rows), shapes).where(F.col("geoid").isNull())
    totals = (rows.where(F.col("county").isNotNull()).groupBy("state", "county")
              .agg(F.coalesce(F.sum("emissions"), F.lit(0.0)).alias("total_emissions"),
                   F.count_distinct("facility_id").alias("n_facility_ids")))
    return matches.join(totals, ["state", "county"]).select(
        "state", "county", "total_emissions", "n_facility_ids")


UNMATCHED_COUNTIES_SQL = MATCHES_SQL + """
SELECT m.state, m.county, t.total_emissions, t.n_facility_ids
FROM m JOIN totals t USING (state, county) WHERE m.geoid IS NULL
"""


def county_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boundary that holds each facility's coordinates beside the one its county name picks.

    Where the two differ, the map shows the facility's emissions in the wrong county.
    """
    rows, shapes = _inputs(spark, data_dir)
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = (rows.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))
              .groupBy("facility_id", "state", "county", "latitude", "longitude")
              .agg(regional.total().alias("total_emissions")))
    named = geo.match_counties(_counties(placed), shapes).withColumnRenamed("geoid", "named_geoid")
    return (location.locate(placed, shapes).join(named, ["state", "county"], "left")
            .select("facility_id", "state", "county", "latitude", "longitude", "located_geoid",
                    "named_geoid", (F.col("located_geoid") == F.col("named_geoid")).alias("agrees"),
                    "total_emissions"))


COUNTY_LOCATION_AUDIT_SQL = MATCHES_SQL + """,
placed AS (SELECT facility_id, state, ckey AS county, latitude, longitude,
                  coalesce(sum(em), 0) AS total_emissions
           FROM rows WHERE NOT isnan(latitude) AND NOT isnan(longitude) GROUP BY ALL),
place AS (SELECT DISTINCT longitude AS x, latitude AS y FROM placed),
rings AS (SELECT pos, geoid, polygon, generate_subscripts(geometry[polygon], 1) AS ring,
                 unnest(geometry[polygon]) AS points
          FROM (SELECT *, generate_subscripts(geometry, 1) AS polygon FROM county_shapes) s),
edges AS (SELECT pos, geoid, polygon, ring, points[k] AS a, points[k + 1] AS b
          FROM (SELECT *, unnest(range(1, len(points))) AS k FROM rings) r),
odd AS (SELECT x, y, pos, geoid, polygon, ring FROM place JOIN edges
        ON (a[2] > y) <> (b[2] > y) AND x < a[1] + (y - a[2]) / (b[2] - a[2]) * (b[1] - a[1])
        GROUP BY ALL HAVING count(*) % 2 = 1),
held AS (SELECT x, y, pos, geoid FROM odd GROUP BY x, y, pos, geoid, polygon
         HAVING min(ring) = 1 AND count(*) = 1),
located AS (SELECT x, y, arg_min(geoid, pos) AS geoid FROM held GROUP BY x, y)
SELECT p.facility_id, p.state, p.county, p.latitude, p.longitude, l.geoid AS located_geoid,
       m.geoid AS named_geoid, l.geoid = m.geoid AS agrees, p.total_emissions
FROM placed p LEFT JOIN located l ON l.x = p.longitude AND l.y = p.latitude
LEFT JOIN m ON m.state = p.state AND m.county = p.county
"""


def _shoelace_sql() -> str:
    """Per ring of ``geometry``: signed sums a, mx, my (outer rings added, holes subtracted)."""
    cross = "r[k][1] * r[k+1][2] - r[k+1][1] * r[k][2]"
    sign = (f"(CASE WHEN len(r) < 4 THEN 0 WHEN j = 1 THEN 1 ELSE -1 END) * "
            f"sign(list_sum(list_transform(range(1, len(r)), lambda k: {cross})))")

    def term(weight: str) -> str:
        return f"list_sum(list_transform(range(1, len(r)), lambda k: {weight}({cross})))"
    return (f"flatten(list_transform(geometry, lambda poly: list_transform(poly, lambda r, j: "
            f"{{'a': {sign} * {term('')}, "
            f"'mx': {sign} * {term('(r[k][1] + r[k+1][1]) * ')}, "
            f"'my': {sign} * {term('(r[k][2] + r[k+1][2]) * ')}}})))")


SHAPE_SUMS_SQL = MATCHES_SQL + f""",
g AS (SELECT v.pos, v.geoid, v.name, v.emissions, {_shoelace_sql()} AS rings FROM vals v),
sums AS (SELECT pos, geoid, name, emissions,
                list_sum(list_transform(rings, lambda x: x.a)) AS a,
                list_sum(list_transform(rings, lambda x: x.mx)) AS mx,
                list_sum(list_transform(rings, lambda x: x.my)) AS my FROM g)
"""

COUNTY_LABEL_POINTS_SQL = SHAPE_SUMS_SQL + """
SELECT pos, geoid, name, CASE WHEN a <> 0 THEN mx / (3 * a) END AS x,
       CASE WHEN a <> 0 THEN my / (3 * a) END AS y
FROM sums WHERE emissions > 0
"""

COUNTY_EMISSION_INTENSITY_SQL = SHAPE_SUMS_SQL + """
SELECT pos, geoid, a / 2 AS area, emissions,
       CASE WHEN a <> 0 THEN emissions / (a / 2) END AS intensity
FROM sums
"""
