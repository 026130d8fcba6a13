"""Geospatial queries on taxi pickups and trips."""

from pyspark.sql import DataFrame, SparkSession

from pipekit.analytics import maps
from pipekit.plans.rides import USABLE_POSITION_SQL
from pipekit.plans.tables import read_table

PICKUPS_SQL = f"""
SELECT DISTINCT * FROM ride_points WHERE ride_status = 'pickup' AND {USABLE_POSITION_SQL}
"""
TRIPS_SQL = f"""
WITH ends AS (
    SELECT * FROM (SELECT DISTINCT * FROM ride_points)
    QUALIFY count(*) OVER (PARTITION BY ride_id, ride_status) = 1 AND {USABLE_POSITION_SQL})
SELECT ride_id, a.latitude AS from_lat, a.longitude AS from_lon, b.latitude AS to_lat,
       b.longitude AS to_lon, b.meter_reading AS fare,
       (epoch_us(b.event_timestamp) - epoch_us(a.event_timestamp)) / 1e6 AS seconds
FROM ends a JOIN ends b USING (ride_id)
WHERE a.ride_status = 'pickup' AND b.ride_status = 'dropoff' AND b.event_timestamp > a.event_timestamp
"""


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five grid cells by pickup count for each hour."""
    return maps.hourly_hotspots(read_table(spark, data_dir, "ride_points"))


PICKUP_HOTSPOTS_SQL = f"""
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start
                           ORDER BY n_pickups DESC, cell_lat, cell_lon))::INT AS place,
       cell_lat, cell_lon, n_pickups
FROM (SELECT date_trunc('hour', event_timestamp) AS hour_start, floor(latitude * 128)::INT AS cell_lat,
             floor(longitude * 128)::INT AS cell_lon, count(*) AS n_pickups
      FROM ({PICKUPS_SQL}) GROUP BY ALL)
QUALIFY place <= 5
"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean duration and mean fare per origin and destination grid cell."""
    return maps.aggregate_cell_flows(read_table(spark, data_dir, "ride_points"))


ORIGIN_DESTINATION_FLOWS_SQL = f"""
SELECT floor(from_lat * 128)::INT AS from_lat, floor(from_lon * 128)::INT AS from_lon,
       floor(to_lat * 128)::INT AS to_lat, floor(to_lon * 128)::INT AS to_lon,
       count(*) AS n_trips, avg(seconds) AS mean_seconds, avg(fare) AS mean_fare
FROM ({TRIPS_SQL}) GROUP BY 1, 2, 3, 4
"""


def busy_pickup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with high pickup counts into connected components."""
    return maps.find_busy_areas(read_table(spark, data_dir, "ride_points"))


BUSY_PICKUP_AREAS_SQL = f"""
WITH RECURSIVE busy AS (
    SELECT floor(latitude * 512)::INT AS cell_lat, floor(longitude * 512)::INT AS cell_lon,
           count(*) AS n_pickups
    FROM ({PICKUPS_SQL}) GROUP BY 1, 2 QUALIFY count(*) >= avg(count(*)) OVER ()),
reached AS (
    SELECT *, [cell_lat, cell_lon] AS origin FROM busy
    UNION
    SELECT b.*, origin FROM reached r
    JOIN busy b ON abs(b.cell_lat - r.cell_lat) <= 1 AND abs(b.cell_lon - r.cell_lon) <= 1)
SELECT cell_lat, cell_lon, n_pickups, min(origin)[1] AS area_lat, min(origin)[2] AS area_lon
FROM reached GROUP BY ALL
"""


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells with a PageRank-style random walk over the observed trips."""
    return maps.rank_cells(read_table(spark, data_dir, "ride_points"))


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to the nearest of twelve fitted cluster centers."""
    return maps.cluster_pickup_zones(read_table(spark, data_dir, "ride_points"))
