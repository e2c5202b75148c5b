"""Passing networks: directed graphs with players as nodes and completed pass counts as edge weights.

The network measures follow Lopez Pena and Touchette, "A network theory analysis of football strategies".
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.facts import build_measures, deduplicate_events
from pitchlake.analytics.teams import TEAM_MATCH_KEY, TEAM_SEASON_KEY
from pitchlake.functions.pitch import enters_final_third, in_penalty_box
from pitchlake.operators import graphs
from pitchlake.sources.versions import join_listings

IS_NETWORK_PASS = "is_completed_pass AND team_id IS NOT NULL AND player_id IS NOT NULL AND recipient_id IS NOT NULL"


def team_pass_summary(facts: DataFrame) -> DataFrame:
    """Summarise each team's passes: attempted, completed, into the final third and into the penalty box."""
    passes = deduplicate_events(
        facts.filter("is_pass AND team_id IS NOT NULL"),
        "team_id",
        "is_completed_pass",
        enters_final_third("start_x", "end_x").alias("to_final_third"),
        in_penalty_box("end_x", "end_y").alias("to_box"),
    )
    return passes.groupBy("team_id").agg(
        F.expr("count(*) AS passes"),
        *build_measures("completed_passes"),
        F.expr("count_if(is_completed_pass) / count(*) AS completion_rate"),
        F.expr("count_if(to_final_third) AS final_third_passes"),
        F.expr("count_if(to_box) AS box_passes"),
    )


def _get_network_passes(facts: DataFrame, *extra_columns: str) -> DataFrame:
    return deduplicate_events(
        facts.filter(IS_NETWORK_PASS),
        "team_id",
        "player_id AS passer_id",
        "recipient_id",
        *extra_columns,
    )


def network_edges(facts: DataFrame) -> DataFrame:
    """Count completed passes per match, team, passer and recipient."""
    passes_by_pair = _get_network_passes(facts).groupBy(
        *TEAM_MATCH_KEY, "passer_id", "recipient_id"
    )
    return passes_by_pair.agg(F.count("*").alias("pass_count"))


def network_nodes(facts: DataFrame) -> DataFrame:
    """Compute each player's passes made and received, degree and mean pass start location per match."""
    endpoints = _get_network_passes(facts, "start_x", "start_y").selectExpr(
        *TEAM_MATCH_KEY,
        """stack(2, passer_id, recipient_id, true, start_x, start_y,
                    recipient_id, passer_id, false, NULL, NULL) AS (player_id, partner_id, is_passer, x, y)""",
    )
    pair_totals = endpoints.groupBy(*TEAM_MATCH_KEY, "player_id", "partner_id").agg(
        F.expr("count_if(is_passer) AS made"),
        F.expr("count_if(NOT is_passer) AS received"),
        *(
            F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
            for agg_func in ("sum", "count")
            for axis in "xy"
        ),
    )
    return pair_totals.groupBy(*TEAM_MATCH_KEY, "player_id").agg(
        F.expr("sum(made) AS passes_made"),
        F.expr("sum(received) AS passes_received"),
        F.expr("count_if(partner_id != player_id) AS degree"),
        *(
            F.expr(f"try_divide(sum(sum_{axis}), sum(count_{axis})) AS mean_{axis}")
            for axis in "xy"
        ),
    )


def _build_graph_edges(passes: DataFrame, graph_keys: tuple[str, ...]) -> DataFrame:
    return (
        passes.filter("passer_id != recipient_id")
        .groupBy(*graph_keys, F.expr("passer_id AS src"), F.expr("recipient_id AS dst"))
        .agg(F.count("*").alias("weight"))
    )


def _build_match_edges(facts: DataFrame) -> DataFrame:
    return _build_graph_edges(_get_network_passes(facts), TEAM_MATCH_KEY)


def _build_season_edges(facts: DataFrame, listings: DataFrame) -> DataFrame:
    return _build_graph_edges(
        join_listings(_get_network_passes(facts), listings), TEAM_SEASON_KEY
    )


def network_pagerank(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each player's PageRank in their team's season passing network. Scores sum to 1 per network."""
    return graphs.pagerank(
        _build_season_edges(facts, listings), TEAM_SEASON_KEY
    ).withColumnRenamed("node", "player_id")


def network_path_centrality(facts: DataFrame) -> DataFrame:
    """Compute each player's closeness and betweenness centrality in their team's match passing network."""
    return graphs.path_centrality(
        _build_match_edges(facts), TEAM_MATCH_KEY
    ).withColumnRenamed("node", "player_id")


def network_triangles(facts: DataFrame) -> DataFrame:
    """Compute each player's triangle count and local clustering coefficient in their team's match passing network."""
    triangles = graphs.triangles(_build_match_edges(facts), TEAM_MATCH_KEY)
    return triangles.withColumnsRenamed({"node": "player_id", "degree": "partners"})


def network_communities(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Detect communities of players who pass mostly among themselves in each team's season network.

    Returns one row per team, season and player. ``community_id`` is the smallest player id in the community, and
    ``inside_share`` is the fraction of the player's passes, made or received, that stay within it. ``modularity``
    measures the strength of the team's community structure: 0 is no better than random.
    """
    communities = graphs.communities(
        _build_season_edges(facts, listings), TEAM_SEASON_KEY
    )
    return communities.selectExpr(
        *TEAM_SEASON_KEY,
        "node AS player_id",
        "community AS community_id",
        "community_size",
        "strength AS passes",
        "inside_strength / strength AS inside_share",
        "modularity",
    )
