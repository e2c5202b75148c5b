"""Player analytics: the player dimension, team history, positions, minutes played and KPIs."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pitchlake.analytics.facts import (
    get_measure_input_columns,
    build_measures,
    deduplicate_events,
)
from pitchlake.functions.events import has_played, is_starter
from pitchlake.functions.pitch import (
    enters_final_third,
    in_penalty_box,
    planar_distance,
)
from pitchlake.functions.text import parse_clock_seconds
from pitchlake.operators.crowding import find_skewed_keys
from pitchlake.operators.keyed import attach
from pitchlake.operators.ordered import (
    GroupOrdering,
    RunningAggregate,
    add_lookback_columns,
    add_running_aggregates,
)
from pitchlake.sources.versions import SEASON_KEY, join_listings

APPEARANCE_KEY = ("match_id", "player_id")

# SQL predicate: spell ``s`` from ``build_squad_spells`` contains the event time (``period``, ``clock``).
SPELL_CONTAINS_EVENT = """(s.from_period < period OR (s.from_period = period AND s.start <= clock))
    AND (s.stop IS NULL OR s.to_period > period OR (s.to_period = period AND s.stop > clock))"""


def _explode_lineup_entries(lineups: DataFrame) -> DataFrame:
    """Return one row per lineup entry with a non-null player id. The result may contain duplicates."""
    entries = lineups.selectExpr(
        "string(match_id) AS match_id", "team_id", "explode(lineup) AS member"
    )
    return entries.select("match_id", "team_id", "member.*").filter(
        "player_id IS NOT NULL"
    )


def _get_lineup_player_ids(lineups: DataFrame) -> DataFrame:
    """Return only the id columns of ``_explode_lineup_entries``, without reading the other nested fields."""
    entries = lineups.selectExpr(
        "string(match_id) AS match_id",
        "team_id",
        "explode(lineup.player_id) AS player_id",
    )
    return entries.filter("player_id IS NOT NULL")


def build_appearances(lineups: DataFrame) -> DataFrame:
    """Return one row per match and squad member, using the smallest team id if several teams list the player."""
    return (
        _get_lineup_player_ids(lineups)
        .groupBy(*APPEARANCE_KEY)
        .agg(F.min("team_id").alias("team_id"))
    )


def build_squad_spells(lineups: DataFrame, *extra_keys: str) -> DataFrame:
    """Collect the distinct ``spells`` and minimum team id (``smallest_team``) per match, player and ``extra_keys``.

    Spells with unparseable clocks are excluded, and ``stop`` is null for an open-ended spell. Duplicates are combined
    before the shuffle, so each set holds only the few spells that a lineup lists for a player.
    """
    spells = (
        _explode_lineup_entries(lineups)
        .selectExpr(*APPEARANCE_KEY, "team_id", "inline_outer(positions)")
        .withColumns(
            {
                "start": parse_clock_seconds("`from`"),
                "stop": parse_clock_seconds("`to`"),
            }
        )
    )
    has_valid_clocks = "start IS NOT NULL AND (`to` IS NULL OR stop IS NOT NULL)"
    spell_sql = "struct(start, stop, from_period, to_period, position_id)"
    return spells.groupBy(*APPEARANCE_KEY, *extra_keys).agg(
        F.min("team_id").alias("smallest_team"),
        F.expr(f"collect_set(if({has_valid_clocks}, {spell_sql}, NULL)) AS spells"),
    )


def player_minutes(lineups: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each squad member's playing time per match. Open-ended spells end at the match's last event."""
    match_end_times = facts.groupBy("match_id").agg(F.max("clock").alias("final_clock"))
    # Merge overlapping intervals: in start order, each spell adds only the time after the latest stop so far.
    seconds_played_sql = """
        aggregate(
            transform(sort_array(spells), s -> struct(s.start AS start, coalesce(s.stop, final_clock, 0) AS stop)),
            struct(0L AS seconds, 0L AS reached),
            (so_far, s) -> struct(
                so_far.seconds + greatest(s.stop - greatest(s.start, so_far.reached), 0) AS seconds,
                greatest(so_far.reached, s.stop) AS reached),
            so_far -> so_far.seconds)"""
    return (
        attach(build_squad_spells(lineups), match_end_times, ["match_id"], "left")
        .selectExpr(
            *APPEARANCE_KEY,
            "smallest_team AS team_id",
            f"{seconds_played_sql} AS seconds_played",
        )
        .selectExpr("*", "seconds_played / 60 AS minutes_played")
    )


def event_positions(facts: DataFrame, lineups: DataFrame) -> DataFrame:
    """Look up the player's position and on-pitch status at the time of each event.

    If several spells contain the event, the one with the latest start is used, with ties broken by the smallest
    position id.
    """
    active_spells_sql = f"filter(spells, s -> {SPELL_CONTAINS_EVENT})"
    sort_key_sql = "struct(-s.from_period, -s.start, s.position_id IS NULL, s.position_id AS position_id)"
    events = deduplicate_events(
        facts.filter("player_id IS NOT NULL"), "player_id", "period", "clock"
    )
    return (
        attach(events, build_squad_spells(lineups), APPEARANCE_KEY, "left")
        .selectExpr(
            "*",
            f"array_min(transform({active_spells_sql}, s -> {sort_key_sql})) AS spell",
        )
        .selectExpr(
            "match_id",
            "event_id",
            "player_id",
            "spell.position_id",
            """CASE WHEN spell IS NOT NULL THEN 'on_pitch'
                    WHEN spells IS NOT NULL THEN 'off_pitch'
                    ELSE 'not_listed' END AS status""",
        )
    )


def player_match_kpis(facts: DataFrame, lineups: DataFrame) -> DataFrame:
    """Compute each squad member's KPIs per match. Totals are zero for unused substitutes."""
    measure_names = (
        "passes",
        "completed_passes",
        "receipts",
        "shots",
        "goals",
        "xg",
        "defensive_actions",
    )
    is_pass = F.col("is_pass")
    distance = planar_distance("start_x", "start_y", "end_x", "end_y")
    events = deduplicate_events(
        facts.filter("player_id IS NOT NULL"),
        "player_id",
        *get_measure_input_columns(*measure_names),
        (is_pass & enters_final_third("start_x", "end_x")).alias("is_final_third_pass"),
        (is_pass & in_penalty_box("end_x", "end_y")).alias("is_box_pass"),
        F.when(F.col("is_carry"), distance).alias("carried"),
    )
    totals = events.groupBy(*APPEARANCE_KEY).agg(
        *build_measures(*measure_names),
        F.expr("count_if(is_final_third_pass) AS final_third_passes"),
        F.expr("count_if(is_box_pass) AS box_passes"),
        F.expr("sum(carried) AS carry_distance"),
    )
    return (
        build_appearances(lineups)
        .join(totals, list(APPEARANCE_KEY), "left")
        .fillna(
            0, [*measure_names, "final_third_passes", "box_passes", "carry_distance"]
        )
        .selectExpr(
            *APPEARANCE_KEY,
            "team_id",
            "passes",
            "completed_passes",
            "try_divide(completed_passes, passes) AS completion_rate",
            "final_third_passes",
            "box_passes",
            "receipts",
            "shots",
            "goals",
            "xg",
            "carry_distance",
            "defensive_actions",
        )
    )


def player_kpis(facts: DataFrame, lineups: DataFrame) -> DataFrame:
    """Extend ``player_match_kpis`` with minutes played and per-90 rates for the main measures."""
    minutes = player_minutes(lineups, facts).select(*APPEARANCE_KEY, "minutes_played")
    per90_measures = ("passes", "shots", "goals", "xg", "defensive_actions")
    kpis = player_match_kpis(facts, lineups).join(minutes, list(APPEARANCE_KEY))
    return kpis.selectExpr(
        "*",
        *(
            f"try_divide(90 * {name}, minutes_played) AS {name}_per90"
            for name in per90_measures
        ),
    )


def season_per90(
    facts: DataFrame, lineups: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compute each player's season totals and per-90 rates over the matches where they are in the lineup."""
    measure_names = ("passes", "shots", "goals")
    passes_and_shots = facts.filter("(is_pass OR is_shot) AND player_id IS NOT NULL")
    events = deduplicate_events(
        passes_and_shots, "player_id", *get_measure_input_columns(*measure_names)
    )
    match_totals = events.groupBy(*APPEARANCE_KEY).agg(*build_measures(*measure_names))
    appearance_stats = player_minutes(lineups, facts).join(
        match_totals, list(APPEARANCE_KEY), "left"
    )
    return (
        join_listings(appearance_stats, listings)
        .groupBy(*SEASON_KEY, "player_id")
        .agg(
            F.expr("sum(seconds_played) / 60 AS minutes"),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measure_names),
        )
        .selectExpr(
            "*",
            *(
                f"try_divide(90 * {name}, minutes) AS {name}_per90"
                for name in measure_names
            ),
        )
    )


def scorer_ranking(facts: DataFrame, listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` scorers of each season. Players tied on goals share a rank and are all included."""
    shots = deduplicate_events(
        facts.filter("is_shot AND player_id IS NOT NULL"), "player_id", "is_goal", "xg"
    )
    scorers = (
        join_listings(shots, listings)
        .groupBy(*SEASON_KEY, "player_id")
        .agg(F.count("*").alias("shots"), *build_measures("goals", "xg"))
        .filter("goals > 0")
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a season's rows.
    rank_sql = f"rank() OVER (PARTITION BY {', '.join(SEASON_KEY)} ORDER BY goals DESC) AS scorer_rank"
    return scorers.selectExpr(
        *SEASON_KEY, "player_id", rank_sql, "goals", "shots", "xg"
    ).filter(f"scorer_rank <= {top_n}")


def player_dimension(lineups: DataFrame) -> DataFrame:
    """Build one record per player, using the name and country spellings that appear in the most matches."""
    flags = {"played": has_played("positions"), "started": is_starter("positions")}
    # Unpivot the attributes so one aggregation yields the distinct values and match counts behind every output column.
    unpivot_sql = """stack(6, 'name', player_name, 'country', country.name, 'team', string(team_id), 'squad', '',
                             'played', if(played, '', NULL), 'started', if(started, '', NULL))"""
    value_counts = (
        _explode_lineup_entries(lineups)
        .withColumns(flags)
        .selectExpr(*APPEARANCE_KEY, f"{unpivot_sql} AS (attribute, value)")
        .filter("value IS NOT NULL")
        .groupBy("player_id", "attribute", "value")
        .agg(F.count_distinct("match_id").alias("matches"))
    )
    most_frequent_sql = "min(struct(-matches, value))"
    agg_exprs = {
        "player_name": f"({most_frequent_sql} FILTER (WHERE attribute = 'name')).value",
        "country_name": f"({most_frequent_sql} FILTER (WHERE attribute = 'country')).value",
        "spellings": "count_if(attribute = 'name')",
        "teams": "count_if(attribute = 'team')",
        "squad_matches": "sum(if(attribute = 'squad', matches, 0))",
        "played_matches": "sum(if(attribute = 'played', matches, 0))",
        "starts": "sum(if(attribute = 'started', matches, 0))",
    }
    return value_counts.groupBy("player_id").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def team_history(lineups: DataFrame, matches: DataFrame) -> DataFrame:
    """Build each player's team history as a type 2 slowly changing dimension, with one row per stint.

    A stint is a run of consecutive dated appearances for one team, valid until the next stint starts.
    """
    match_dates = matches.filter("match_date IS NOT NULL").select(
        "match_id", "match_date"
    )
    dated_appearances = attach(
        build_appearances(lineups), match_dates, ["match_id"]
    ).selectExpr(
        "player_id",
        "team_id",
        "match_date",
        "try_cast(match_id AS BIGINT) AS match_number",
    )
    skewed_players = find_skewed_keys(_get_lineup_player_ids(lineups), ["player_id"])
    date_ordering = GroupOrdering(
        ["player_id"], ["match_date", "match_number"], skewed_players
    )

    def flag_stint_start(window: WindowSpec) -> dict[str, Column]:
        return {"begins": ~F.col("team_id").eqNullSafe(F.lag("team_id").over(window))}

    with_stint_boundaries = add_running_aggregates(
        add_lookback_columns(dated_appearances, date_ordering, 1, flag_stint_start),
        date_ordering,
        begun=RunningAggregate(F.sum, "bigint(begins)"),
        next_start=RunningAggregate(F.min, "if(begins, match_date, NULL)", ahead=True),
    )
    stint_number = F.expr("int(coalesce(begun, 0) + int(begins)) AS stint_number")
    return with_stint_boundaries.groupBy("player_id", stint_number, "team_id").agg(
        F.min("match_date").alias("valid_from"),
        F.min("next_start").alias("valid_to"),
        F.count("*").alias("match_count"),
    )
