"""Analytics queries over feed tables in a folder or a warehouse. Each query takes ``(spark, tables)``."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.analytics import (
    defence,
    estimates,
    impact,
    passing,
    players,
    possessions,
    shots,
    space,
    teams,
)
from pitchlake.analytics.facts import read_facts
from pitchlake.analytics.threat import ThreatModel, threat_by_player
from pitchlake.sources.feed_tables import FeedTables, read_table
from pitchlake.sources.versions import get_latest_matches


def _read_matches(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return get_latest_matches(read_table(spark, tables, "raw_matches"))


def _read_lineups(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return read_table(spark, tables, "raw_lineups")


def _read_frames(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return read_table(spark, tables, "raw_frames")


def team_pass_summary(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Count each team's passes: attempted, completed, into the final third and into the box."""
    return passing.team_pass_summary(read_facts(spark, tables))


def passing_network_edges(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return the passer-to-recipient edges of each team's passing network in each match."""
    return passing.network_edges(read_facts(spark, tables))


def passing_network_nodes(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return each player's pass volume, partners and average location in a match's passing network."""
    return passing.network_nodes(read_facts(spark, tables))


def passing_network_pagerank(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute each player's PageRank in their team's passing network for a season."""
    return passing.network_pagerank(
        read_facts(spark, tables), _read_matches(spark, tables)
    )


def passing_network_path_centrality(
    spark: SparkSession, tables: FeedTables
) -> DataFrame:
    """Compute each player's closeness and betweenness centrality in their team's passing network."""
    return passing.network_path_centrality(read_facts(spark, tables))


def passing_network_triangles(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute each player's triangle count and clustering coefficient in the passing network."""
    return passing.network_triangles(read_facts(spark, tables))


def passing_network_communities(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Detect communities of players in each team's passing network for a season."""
    return passing.network_communities(
        read_facts(spark, tables), _read_matches(spark, tables)
    )


def expected_threat_grid(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute the probability of a goal within five actions from each cell of a 16 by 12 grid."""
    return ThreatModel.fit(read_facts(spark, tables)).cells(spark)


def expected_threat_actions(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute the expected threat added by each completed pass and carry."""
    facts = read_facts(spark, tables)
    return ThreatModel.fit(facts).value_moves(facts)


def player_threat_added(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Sum the expected threat added by each player's passes and carries per season."""
    return threat_by_player(
        expected_threat_actions(spark, tables), _read_matches(spark, tables)
    )


def possession_sequences(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return the team, duration, progression and outcome of each possession."""
    return possessions.possession_sequences(read_facts(spark, tables))


def possession_pass_motifs(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Summarise each team's passing style by its three-pass motifs."""
    return possessions.pass_motifs(read_facts(spark, tables))


def goal_assists(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return each assist with the resulting goal."""
    return possessions.goal_assists(read_facts(spark, tables))


def player_xg_chain(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute each player's xG chain: the expected goals of the attacks they were involved in."""
    return possessions.xg_chain(read_facts(spark, tables))


def match_kpis(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute each team's KPIs per match."""
    return teams.match_kpis(read_facts(spark, tables))


def team_shot_profile(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute each team's shooting statistics per season."""
    return teams.shot_profile(read_facts(spark, tables), _read_matches(spark, tables))


def season_standings(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Build the league table for every competition and season."""
    return teams.season_standings(_read_matches(spark, tables))


def team_rolling_form(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return each team's xG for and against per match, with rolling means over its previous five matches."""
    return teams.rolling_form(read_facts(spark, tables), _read_matches(spark, tables))


def game_state_splits(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Aggregate each team's metrics by game state: leading, level or trailing."""
    return teams.game_state_splits(read_facts(spark, tables))


def pressure_regains(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute how often each team regains possession within five seconds of a pressure."""
    return teams.pressure_regains(read_facts(spark, tables))


def pressing_intensity(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute the build-up passes allowed per challenge (PPDA) for each team in each match."""
    return teams.pressing_intensity(read_facts(spark, tables))


def team_zone_heatmap(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Count each team's passes, carries, shots and defensive actions by pitch zone."""
    return teams.zone_heatmap(read_facts(spark, tables))


def player_match_kpis(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute each squad member's KPIs per match."""
    return players.player_match_kpis(
        read_facts(spark, tables), _read_lineups(spark, tables)
    )


def player_kpis(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute each squad member's KPIs per match, with minutes played and per-90 rates."""
    return players.player_kpis(read_facts(spark, tables), _read_lineups(spark, tables))


def player_minutes(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute the minutes played by each squad member in each match."""
    return players.player_minutes(
        _read_lineups(spark, tables), read_facts(spark, tables)
    )


def player_season_per90(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute each player's season totals and rates per 90 minutes."""
    return players.season_per90(
        read_facts(spark, tables),
        _read_lineups(spark, tables),
        _read_matches(spark, tables),
    )


def player_on_pitch_impact(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute a team's goals and chances for and against with each player on and off the pitch."""
    return impact.on_pitch_impact(
        read_facts(spark, tables), _read_lineups(spark, tables)
    )


def season_scorer_ranking(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return the top ten scorers of every season, with their expected goals."""
    return players.scorer_ranking(
        read_facts(spark, tables), _read_matches(spark, tables)
    )


def event_player_positions(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return the position of each event's player as of the event time."""
    return players.event_positions(
        read_facts(spark, tables), _read_lineups(spark, tables)
    )


def player_dimension(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return one record per player, with a canonical name and career counts."""
    return players.player_dimension(_read_lineups(spark, tables))


def player_team_history(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Return each player's team history, with the effective date range of each stint."""
    return players.team_history(
        _read_lineups(spark, tables), _read_matches(spark, tables)
    )


def frame_proximity(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute the proximity of opponents to the actor of each tracked event."""
    return space.opponent_proximity(_read_frames(spark, tables))


def pass_completion_by_space(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute each team's pass completion rate, bucketed by the passer's distance to the nearest opponent."""
    return space.completion_by_space(
        read_facts(spark, tables), _read_frames(spark, tables)
    )


def shot_frame_geometry(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute each shot's distance and angle to goal, defenders in the shot cone and goalkeeper distance."""
    return shots.shot_geometry(read_facts(spark, tables))


def line_breaking_passes(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Count the opponents bypassed by each completed forward pass."""
    return defence.line_breaking_passes(
        read_facts(spark, tables), _read_frames(spark, tables)
    )


def defensive_line_gaps(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute the gaps between adjacent players in the opponents' defensive line."""
    return defence.defensive_line_gaps(_read_frames(spark, tables))


def gap_vector_index(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Measure how the gaps in a defensive line change during an attack, and where they are widening."""
    return defence.gap_vector_index(
        read_facts(spark, tables), _read_frames(spark, tables)
    )


def frame_team_shape(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute the centroid, width, depth and convex hull area of each team in each tracking frame."""
    return space.team_shape(_read_frames(spark, tables))


def frame_space_control(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Compute the acting team's Voronoi share of the pitch in each tracking frame."""
    return space.space_control(_read_frames(spark, tables))


def visible_area_coverage(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Summarise the pitch area and the number of players visible to the camera in each match."""
    return space.camera_coverage(_read_frames(spark, tables))


def approx_distinct_players(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Estimate distinct player and match counts per season, per competition and overall."""
    return estimates.distinct_players(
        read_facts(spark, tables), _read_matches(spark, tables)
    )


def approx_move_distance_quantiles(
    spark: SparkSession, tables: FeedTables
) -> DataFrame:
    """Estimate quantiles of each team's pass and carry distances."""
    return estimates.move_distance_quantiles(read_facts(spark, tables))


def approx_frequent_pass_pairs(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Estimate the most frequent passer-recipient pairs among completed passes."""
    return estimates.frequent_pass_pairs(read_facts(spark, tables))
