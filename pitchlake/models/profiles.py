"""Player similarity and role clustering based on the distribution of events across pitch zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.facts import HAS_START, deduplicate_events
from pitchlake.functions.pitch import ZONES
from pitchlake.operators.neighbour_descent import approximate_neighbours
from pitchlake.operators.neighbours import nearest_neighbours
from pitchlake.runtime import checkpoint


def build_zone_profiles(facts_df: DataFrame, min_events: int = 30) -> DataFrame:
    """Build a ``profile`` of event shares per zone for each player with at least ``min_events`` located events."""
    valid_df = facts_df.filter(f"player_id IS NOT NULL AND {HAS_START}")
    zone_shares_sql = ", ".join(
        f"count_if(zone = {zone}) / count(*)" for zone in range(ZONES.size)
    )
    return (
        deduplicate_events(
            valid_df, "player_id", ZONES.cell("start_x", "start_y").alias("zone")
        )
        .groupBy("player_id")
        .agg(
            F.count("*").alias("event_count"),
            F.expr(f"array({zone_shares_sql}) AS profile"),
        )
        .filter(f"event_count >= {min_events}")
    )


def similar_players(
    profiles_df: DataFrame, count: int = 5, exact: bool = False
) -> DataFrame:
    """Find each player's ``count`` nearest neighbours. With ``exact``, the cost per player grows with the input."""
    vectors_df = profiles_df.selectExpr("player_id AS id", "profile AS vector")
    return (nearest_neighbours if exact else approximate_neighbours)(
        vectors_df, count
    ).selectExpr(
        "id AS player_id",
        "neighbour AS similar_player_id",
        "rank AS similarity_rank",
        "distance",
    )


def cluster_player_roles(
    profiles_df: DataFrame, num_roles: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster players into ``num_roles`` roles with k-means and compute each player's distance to their centroid."""
    assigned_df = _assign_roles(checkpoint(profiles_df), num_roles, seed)
    zone_means_sql = ", ".join(f"avg(profile[{zone}])" for zone in range(ZONES.size))
    centroids_df = F.broadcast(
        assigned_df.groupBy("role_id").agg(F.expr(f"array({zone_means_sql}) AS centre"))
    )
    squared_distance_sql = "aggregate(zip_with(profile, centre, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)"
    return assigned_df.join(centroids_df, "role_id").selectExpr(
        "player_id",
        "event_count",
        "role_id",
        f"sqrt({squared_distance_sql}) AS centre_distance",
    )


def _assign_roles(profiles_df: DataFrame, num_roles: int, seed: int) -> DataFrame:
    """Add ``role_id``, fitting on deduplicated profiles because Spark's k-means needs ``k`` distinct initial centres."""
    features = array_to_vector(F.col("profile"))
    distinct_profiles_df = checkpoint(profiles_df.groupBy("profile").count())
    k = min(num_roles, distinct_profiles_df.count())
    if k < 2:
        return profiles_df.withColumn("role_id", F.lit(0))
    kmeans = KMeans(
        k=k,
        initSteps=k - 1,
        seed=seed,
        tol=1e-3,
        weightCol="count",
        predictionCol="role_id",
    )
    return kmeans.fit(distinct_profiles_df.withColumn("features", features)).transform(
        profiles_df.withColumn("features", features)
    )
