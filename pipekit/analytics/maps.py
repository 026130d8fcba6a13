"""Geospatial analytics for taxi pickups and trips on a latitude/longitude grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.analytics.rides import DROPOFF, PICKUP, has_status
from pipekit.functions.geo import grid_cell, is_valid_position
from pipekit.functions.time import HOUR, seconds_between, window_start
from pipekit.operators.graphs import grid_components, pagerank
from pipekit.operators.learning import fit_kmeans, nearest_centre
from pipekit.operators.ranking import top_n
from pipekit.operators.side_inputs import side_value
from pipekit.sources.storage import truncate_lineage, materialize

# Cells per degree: a district cell is about 870 m from south to north, a block cell about 220 m.
DISTRICT_GRID = 128
BLOCK_GRID = 512


def get_pickups(points: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``message_id`` and ``columns`` for pickups with valid coordinates, deduplicating redeliveries."""
    valid_pickups = points.filter(
        has_status(PICKUP) & is_valid_position("latitude", "longitude")
    )
    return valid_pickups.select("message_id", *columns).distinct()


def build_trips(points: DataFrame) -> DataFrame:
    """Return rides with exactly one pickup and one later drop-off, both with valid coordinates.

    Redelivered messages are identical, so a ride has exactly one pickup if its minimum and maximum
    pickup message ids match. This allows a single aggregation with no prior deduplication.
    """

    def max_for_status(status: str, column: str) -> Column:
        return F.max(F.when(has_status(status), F.col(column)))

    def has_single_message(status: str) -> Column:
        return F.min(F.when(has_status(status), F.col("message_id"))) == max_for_status(
            status, "message_id"
        )

    endpoints = points.filter(
        F.isnotnull("ride_id") & F.col("ride_status").isin(PICKUP, DROPOFF)
    )
    rides = endpoints.groupBy("ride_id").agg(
        (has_single_message(PICKUP) & has_single_message(DROPOFF)).alias("is_clean"),
        max_for_status(PICKUP, "latitude").alias("from_lat"),
        max_for_status(PICKUP, "longitude").alias("from_lon"),
        max_for_status(DROPOFF, "latitude").alias("to_lat"),
        max_for_status(DROPOFF, "longitude").alias("to_lon"),
        seconds_between(
            max_for_status(PICKUP, "event_timestamp"),
            max_for_status(DROPOFF, "event_timestamp"),
        ).alias("seconds"),
        max_for_status(DROPOFF, "meter_reading").alias("fare"),
    )
    has_valid_positions = is_valid_position("from_lat", "from_lon") & is_valid_position(
        "to_lat", "to_lon"
    )
    return rides.filter(
        F.col("is_clean") & (F.col("seconds") > 0) & has_valid_positions
    ).drop("is_clean")


def hourly_hotspots(
    points: DataFrame, n: int = 5, cells_per_degree: int = DISTRICT_GRID
) -> DataFrame:
    """Return the top ``n`` cells by pickup count for each clock hour."""
    pickups = get_pickups(
        points,
        window_start("event_timestamp", HOUR).alias("hour_start"),
        *_grid_cell_columns(cells_per_degree),
    )
    counts = pickups.groupBy("hour_start", "cell_lat", "cell_lon").agg(
        F.count("*").alias("n_pickups")
    )
    ranked = top_n(
        counts, ["hour_start"], [F.desc("n_pickups"), "cell_lat", "cell_lon"], n
    )
    return ranked.select("hour_start", "place", "cell_lat", "cell_lon", "n_pickups")


def aggregate_cell_flows(
    points: DataFrame, cells_per_degree: int = DISTRICT_GRID
) -> DataFrame:
    """Compute the trip count, mean duration and mean fare for each origin-destination cell pair."""
    cells = (
        grid_cell(name, cells_per_degree).alias(name)
        for name in ("from_lat", "from_lon", "to_lat", "to_lon")
    )
    return (
        build_trips(points)
        .groupBy(*cells)
        .agg(
            F.count("*").alias("n_trips"),
            F.avg("seconds").alias("mean_seconds"),
            F.avg("fare").alias("mean_fare"),
        )
    )


def rank_cells(
    points: DataFrame,
    n_iterations: int = 20,
    damping: float = 0.85,
    cells_per_degree: int = DISTRICT_GRID,
) -> DataFrame:
    """Compute each cell's PageRank ``weight`` in the trip graph, with edges weighted by trip count."""

    def encode_node_id(lat_col: str, lon_col: str) -> Column:
        return F.col(lat_col).cast("bigint") * 2**32 + F.col(lon_col) + 2**31

    edges = aggregate_cell_flows(points, cells_per_degree).select(
        encode_node_id("from_lat", "from_lon").alias("source"),
        encode_node_id("to_lat", "to_lon").alias("target"),
        F.col("n_trips").alias("strength"),
    )
    return pagerank(truncate_lineage(edges), n_iterations, damping).select(
        F.shiftright("node", 32).cast("int").alias("cell_lat"),
        (F.pmod("node", F.lit(2**32)) - 2**31).cast("int").alias("cell_lon"),
        "weight",
    )


def find_busy_areas(points: DataFrame, cells_per_degree: int = BLOCK_GRID) -> DataFrame:
    """Find cells with at least the mean pickup count and label each with its area.

    An area is a connected component of adjacent busy cells, identified by its minimum cell.
    """
    pickups = get_pickups(points, *_grid_cell_columns(cells_per_degree))
    counts = truncate_lineage(
        pickups.groupBy("cell_lat", "cell_lon").agg(F.count("*").alias("n_pickups"))
    )
    busy_cells = counts.filter(
        F.col("n_pickups") >= side_value(counts, F.avg("n_pickups"))
    )
    return grid_components(busy_cells, "cell_lat", "cell_lon").select(
        *counts.columns,
        F.col("component.cell_lat").alias("area_lat"),
        F.col("component.cell_lon").alias("area_lon"),
    )


def cluster_pickup_zones(
    points: DataFrame, n_zones: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster pickup locations with k-means and assign each pickup to the zone of its nearest centroid."""
    position_cols = ["latitude", "longitude"]
    pickups = materialize(get_pickups(points, *position_cols))
    centroids = fit_kmeans(pickups, position_cols, "message_id", n_zones, seed) or [
        (0.0, 0.0)
    ]
    assignments = pickups.select(
        "message_id",
        nearest_centre(position_cols, centroids)["number"].alias("zone_id"),
    )
    latitudes, longitudes = (F.lit(list(values)) for values in zip(*centroids))
    return assignments.withColumns(
        {
            "centre_lat": F.get(latitudes, "zone_id"),
            "centre_lon": F.get(longitudes, "zone_id"),
        }
    )


def _grid_cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        grid_cell("latitude", cells_per_degree).alias("cell_lat"),
        grid_cell("longitude", cells_per_degree).alias("cell_lon"),
    ]
