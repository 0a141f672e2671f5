"""Graph analytics on the network of stations connected by trips."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import network
from spokehouse.analytics.communities import assign_service_zones
from spokehouse.sources.inputs import input_star, input_trips


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank on the trip graph to show where bikes tend to end up."""
    return network.compute_pagerank(input_trips(spark, data_dir))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trip graph's connected components to identify stations isolated from the main network."""
    return network.find_connected_components(input_star(spark, data_dir))


def fastest_paths_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths from the busiest station to every other, weighted by typical trip duration."""
    return network.find_fastest_paths_from_hub(input_trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities that most trips stay within, as service zones for planning and rebalancing."""
    return assign_service_zones(input_trips(spark, data_dir))
