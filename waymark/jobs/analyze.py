"""Analytics jobs for sites and itineraries."""

from pyspark.sql import DataFrame, SparkSession

from waymark.plans import insights
from waymark.sources.tables import read_table
from waymark.workspace import Workspace


def offer_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up active site counts by commune, by department and overall."""
    return insights.offer_rollup(Workspace(spark, data_dir, output_dir).catalog)


def top_sites_per_department(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top ten sites in each department by the number of active itineraries that visit them."""
    return insights.top_sites_per_department(
        Workspace(spark, data_dir, output_dir).catalog
    )


def itinerary_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the stop count, commune count and length of each active itinerary."""
    return insights.itinerary_summary(Workspace(spark, data_dir, output_dir).catalog)


def nearby_places(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the three nearest places within two kilometres of each activity."""
    return insights.nearby_places(Workspace(spark, data_dir, output_dir).catalog)


def sites_visited_together(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each site, list the five sites that most often co-occur with it in an itinerary."""
    return insights.sites_visited_together(
        Workspace(spark, data_dir, output_dir).catalog
    )


def site_route_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the centrality of each active site in the graph of consecutive stops."""
    return insights.site_route_rank(Workspace(spark, data_dir, output_dir).catalog)


def site_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find contiguous areas of high site density, regardless of commune boundaries."""
    return insights.site_hotspots(Workspace(spark, data_dir, output_dir).catalog)


def approx_site_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate coordinate quantiles per department to show the distribution of sites and reveal outliers."""
    return insights.coordinate_quantiles(Workspace(spark, data_dir, output_dir).catalog)


def match_activities_to_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each activity to the POI record that describes the same entity."""
    activities, pois = (
        read_table(spark, data_dir, name) for name in ("activity_feed", "poi_feed")
    )
    return insights.match_activities_to_pois(activities, pois)


def poi_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate POI records linked by name and commune, or by location."""
    return insights.poi_duplicate_clusters(read_table(spark, data_dir, "poi_feed"))
