"""Model queries over feed tables stored in a directory or a warehouse. Each takes ``(spark, tables)``."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.analytics.facts import read_facts
from pitchlake.models import chances, evaluation, profiles
from pitchlake.sources.feed_tables import FeedTables


def expected_goals_model(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return the goal probability of each shot."""
    return chances.predict_expected_goals(read_facts(spark, tables))


def expected_goals_calibration(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return predicted and observed scoring rates for training and holdout shots."""
    return evaluation.compute_calibration(
        expected_goals_model(spark, tables), "is_goal", "goal_probability"
    )


def pass_completion_model(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return the completion probability of each pass."""
    return chances.predict_pass_completion(read_facts(spark, tables))


def passing_above_expectation(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compare each player's completed passes with the number expected given pass difficulty."""
    return evaluation.compare_actual_to_expected(
        pass_completion_model(spark, tables), "is_complete", "completion_probability"
    )


def scoring_chance_model(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return, for each pass and carry, the probability that the possession leads to a goal."""
    return chances.predict_scoring_probability(read_facts(spark, tables))


def similar_players(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return each player's five nearest neighbours by zone profile."""
    return profiles.similar_players(
        profiles.build_zone_profiles(read_facts(spark, tables))
    )


def player_role_clusters(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Cluster players into six roles by zone profile."""
    return profiles.cluster_player_roles(
        profiles.build_zone_profiles(read_facts(spark, tables))
    )
