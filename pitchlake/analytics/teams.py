"""Team performance metrics by match, season, game state and zone."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchlake.analytics.facts import (
    HAS_START,
    EVENT_ORDER_KEY,
    build_match_ordering,
    get_measure_input_columns,
    build_measures,
    deduplicate_events,
)
from pitchlake.functions.events import CHALLENGE_TYPES, PRESSURE
from pitchlake.functions.pitch import (
    FINAL_THIRD_X,
    LENGTH,
    ZONES,
    Grid,
    planar_distance,
)
from pitchlake.operators.crowding import find_skewed_keys
from pitchlake.operators.keyed import attach
from pitchlake.operators.ordered import (
    GroupOrdering,
    RunningAggregate,
    exact_median,
    add_lookback_columns,
    add_running_aggregates,
)
from pitchlake.sources.versions import SEASON_KEY, join_listings

TEAM_MATCH_KEY = ("match_id", "team_id")
TEAM_SEASON_KEY = (*SEASON_KEY, "team_id")


def match_kpis(facts: DataFrame) -> DataFrame:
    """Compute each team's passing, shooting and defensive KPIs and share of possession time per match."""
    measure_names = (
        "event_count",
        "passes",
        "completed_passes",
        "shots",
        "goals",
        "xg",
        "defensive_actions",
    )
    events = deduplicate_events(
        facts,
        "team_id AS acting",
        "possession_team_id",
        "duration",
        *get_measure_input_columns(*measure_names),
    )
    # Attribute each event's action to the acting team and its duration to the team in possession.
    attributed_events = events.selectExpr(
        "*", "stack(2, acting, true, possession_team_id, false) AS (team_id, acted)"
    )
    team_totals = (
        attributed_events.filter("team_id IS NOT NULL")
        .groupBy(*TEAM_MATCH_KEY)
        .agg(
            *build_measures(*measure_names, only="acted"),
            F.expr("sum(if(acted, 0, duration)) AS seconds"),
        )
        .selectExpr(
            "*",
            "try_divide(seconds, sum(seconds) OVER (PARTITION BY match_id)) AS possession_share",
        )
    )
    return team_totals.filter("event_count > 0").selectExpr(
        *TEAM_MATCH_KEY,
        "passes",
        "completed_passes",
        "try_divide(completed_passes, passes) AS completion_rate",
        "shots",
        "goals",
        "xg",
        "defensive_actions",
        "possession_share",
    )


def shot_profile(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each team's shooting statistics per season. Distance is from a shot's start to its end location."""
    distance = planar_distance("start_x", "start_y", "end_x", "end_y").alias("distance")
    shot_facts = facts.filter("is_shot AND team_id IS NOT NULL")
    shots = join_listings(
        deduplicate_events(
            shot_facts, "team_id", "is_on_target", "is_goal", "xg", distance
        ),
        listings,
    )
    totals = shots.groupBy(*TEAM_SEASON_KEY).agg(
        F.count("*").alias("shots"),
        F.count_if("is_on_target").alias("on_target"),
        *build_measures("goals", "xg"),
        F.avg("distance").alias("mean_distance"),
    )
    medians = exact_median(
        shots, TEAM_SEASON_KEY, "distance", find_skewed_keys(shot_facts, ["team_id"])
    )
    return attach(
        totals,
        medians.withColumnRenamed("median", "median_distance"),
        TEAM_SEASON_KEY,
        "left",
    )


def season_standings(matches: DataFrame) -> DataFrame:
    """Build league tables from ``get_latest_matches``, ranked by points, then goal difference, then goals scored."""
    completed_matches = matches.filter(
        "home_team_id != away_team_id AND home_score IS NOT NULL AND away_score IS NOT NULL"
    )
    results = completed_matches.selectExpr(
        *SEASON_KEY,
        """stack(2, home_team_id, home_score, away_score,
                    away_team_id, away_score, home_score) AS (team_id, scored, conceded)""",
    )
    agg_exprs = {
        "played": "count(*)",
        "won": "count_if(scored > conceded)",
        "drawn": "count_if(scored = conceded)",
        "lost": "count_if(scored < conceded)",
        "goals_for": "sum(scored)",
        "goals_against": "sum(conceded)",
        "points": "3 * count_if(scored > conceded) + count_if(scored = conceded)",
    }
    standings = results.groupBy(*TEAM_SEASON_KEY).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
        F.expr("sum(scored - conceded) AS goal_difference"),
    )
    # Rank the distinct value combinations, which are far fewer than the teams in a very large competition.
    rank_columns = ("points", "goal_difference", "goals_for")
    rank_window = Window.partitionBy(*SEASON_KEY).orderBy(*map(F.desc, rank_columns))
    rank = (
        (F.sum("count").over(rank_window) - F.col("count") + 1)
        .cast("int")
        .alias("table_rank")
    )
    ranks = (
        standings.groupBy(*SEASON_KEY, *rank_columns)
        .count()
        .select(*SEASON_KEY, *rank_columns, rank)
    )
    return attach(standings, ranks, [*SEASON_KEY, *rank_columns]).select(
        *TEAM_SEASON_KEY, "table_rank", *agg_exprs
    )


def rolling_form(
    facts: DataFrame, matches: DataFrame, window_size: int = 5
) -> DataFrame:
    """Return each team's xG for and against per match, with rolling means over its previous ``window_size`` matches."""
    shots = deduplicate_events(
        facts.filter("is_shot AND team_id IS NOT NULL"), "team_id", "xg"
    )
    valid_matches = matches.filter(
        "match_date IS NOT NULL AND home_team_id != away_team_id"
    )
    fixtures = valid_matches.selectExpr(
        "match_id",
        "match_date",
        "explode(array(home_team_id, away_team_id)) AS team_id",
    )
    team_matches = (
        fixtures.join(facts.select("match_id").distinct(), "match_id", "left_semi")
        .join(
            shots.groupBy(*TEAM_MATCH_KEY).agg(*build_measures("xg")),
            list(TEAM_MATCH_KEY),
            "left",
        )
        .selectExpr("team_id", "match_id", "match_date", "coalesce(xg, 0D) AS xg_for")
    )
    match_window = Window.partitionBy("match_id").orderBy("team_id")
    team_matches = team_matches.withColumns(
        {
            "xg_against": F.coalesce(
                F.lag("xg_for").over(match_window), F.lead("xg_for").over(match_window)
            ),
            "match_number": F.expr("try_cast(match_id AS BIGINT)"),
        }
    )

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-window_size, -1)
        return {
            "prior_matches": F.count("*").over(lookback_window),
            "form_xg_for": F.avg("xg_for").over(lookback_window),
            "form_xg_against": F.avg("xg_against").over(lookback_window),
        }

    date_ordering = GroupOrdering(
        ["team_id"],
        ["match_date", "match_number"],
        find_skewed_keys(fixtures, ["team_id"]),
    )
    return add_lookback_columns(
        team_matches, date_ordering, window_size, build_form_columns
    ).drop("match_number")


def game_state_splits(facts: DataFrame) -> DataFrame:
    """Aggregate each team's metrics when leading, level or trailing. A goal affects only later events' game state."""
    measure_names = (
        "event_count",
        "passes",
        "completed_passes",
        "shots",
        "goals",
        "xg",
    )
    ordering = build_match_ordering(facts)
    team_events = ordering.gathered(facts.filter("team_id IS NOT NULL"))
    events = add_running_aggregates(
        deduplicate_events(
            team_events, "index", "team_id", *get_measure_input_columns(*measure_names)
        ),
        ordering,
        match_goals=RunningAggregate(F.sum, "bigint(is_goal)"),
        team_goals=RunningAggregate(F.sum, "bigint(is_goal)", within=("team_id",)),
    )
    goal_difference = "2 * coalesce(team_goals, 0) - coalesce(match_goals, 0)"
    game_state = F.expr(
        f"CASE sign({goal_difference}) WHEN 1 THEN 'leading' WHEN 0 THEN 'level' ELSE 'trailing' END"
    )
    return events.groupBy("team_id", game_state.alias("game_state")).agg(
        *build_measures(*measure_names)
    )


def pressure_regains(facts: DataFrame, within_seconds: int = 5) -> DataFrame:
    """Count pressures and possession regains within ``within_seconds``, overall and in the final third.

    Possession is pre-aggregated to each team's last event per second, so a pressure joins to at most one row
    for each second of its time window, regardless of the number of events in the match.
    """
    possession_by_second = (
        facts.filter("possession_team_id IS NOT NULL")
        .groupBy("match_id", "period", F.expr("possession_team_id AS team_id"), "clock")
        .agg(F.expr(f"max({EVENT_ORDER_KEY}) AS last_event"))
    )
    pressure_facts = facts.filter(
        f"event_type = '{PRESSURE}' AND team_id != possession_team_id"
    )
    pressures = deduplicate_events(
        pressure_facts,
        "index",
        "period",
        "team_id",
        "clock",
        f"start_x >= {FINAL_THIRD_X} AS is_high",
    )
    exploded_pressures = pressures.withColumn(
        "clock", F.expr(f"explode(sequence(clock, clock + {within_seconds}))")
    )
    return (
        attach(
            exploded_pressures,
            possession_by_second,
            ["match_id", "period", "team_id", "clock"],
            "left",
        )
        .groupBy(*TEAM_MATCH_KEY, "event_id", "is_high")
        .agg(F.expr(f"bool_or(last_event > {EVENT_ORDER_KEY}) AS is_regained"))
        .groupBy(*TEAM_MATCH_KEY)
        .agg(
            F.expr("count(*) AS pressures"),
            F.expr("count_if(is_regained) AS regains"),
            F.expr("count_if(is_high) AS high_pressures"),
            F.expr("count_if(is_high AND is_regained) AS high_regains"),
            F.expr("count_if(is_regained) / count(*) AS regain_rate"),
        )
    )


def pressing_intensity(facts: DataFrame, build_up_yards: float = 72) -> DataFrame:
    """Compute opponent passes allowed per challenge (PPDA) by team and match. Lower means more intense pressing.

    Only events within ``build_up_yards`` of the opponents' goal line count, by default three fifths of the pitch.
    """
    events = deduplicate_events(
        facts.filter("team_id IS NOT NULL"),
        "team_id",
        f"is_pass AND start_x <= {build_up_yards} AS is_build_up",
        f"event_type IN {CHALLENGE_TYPES} AND start_x >= {LENGTH - build_up_yards} AS is_challenge",
    )
    return (
        events.groupBy(*TEAM_MATCH_KEY)
        .agg(
            F.count_if("is_build_up").alias("own"),
            F.count_if("is_challenge").alias("challenges"),
        )
        .selectExpr(
            *TEAM_MATCH_KEY,
            "sum(own) OVER (PARTITION BY match_id) - own AS passes_allowed",
            "challenges",
        )
        .selectExpr(
            "*", "try_divide(passes_allowed, challenges) AS passes_per_challenge"
        )
    )


def zone_heatmap(facts: DataFrame, grid: Grid = ZONES) -> DataFrame:
    """Compute the count and share of each team's passes, carries, shots and defensive actions by zone."""
    action_expr = """CASE WHEN is_pass THEN 'pass' WHEN is_carry THEN 'carry'
                     WHEN is_shot THEN 'shot' WHEN is_defensive THEN 'defensive' END AS action"""
    zoned_events = deduplicate_events(
        facts.filter(f"team_id IS NOT NULL AND {HAS_START}"),
        "team_id",
        action_expr,
        grid.column("start_x").alias("zone_x"),
        grid.row("start_y").alias("zone_y"),
    )
    return (
        zoned_events.filter("action IS NOT NULL")
        .groupBy("team_id", "action", "zone_x", "zone_y")
        .agg(*build_measures("event_count"))
        .selectExpr(
            "*",
            "event_count / sum(event_count) OVER (PARTITION BY team_id, action) AS share",
        )
    )
