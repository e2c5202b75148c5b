"""Data quality checks on the raw nested feeds, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.facts import (
    build_event_facts,
    build_match_ordering,
    deduplicate_events,
)
from pitchlake.functions.events import is_starter
from pitchlake.functions.pitch import BOUNDS, Bounds
from pitchlake.functions.text import parse_clock_seconds
from pitchlake.operators.keyed import attach, union_by_name
from pitchlake.operators.ordered import RunningAggregate, add_running_aggregates
from pitchlake.sources.versions import (
    LISTING_KEY,
    get_latest_matches,
    flatten_match_versions,
)


def check_coordinate_bounds(
    events: DataFrame, frames: DataFrame, bounds: Bounds = BOUNDS
) -> DataFrame:
    """Count incomplete, out-of-bounds (per axis) and valid coordinates for each match and point source."""
    checks = {
        "points": "point IS NOT NULL",
        "incomplete": "point IS NOT NULL AND (get(point, 0) IS NULL OR get(point, 1) IS NULL)",
        "bad_x": f"NOT {bounds.accepts_x('get(point, 0)')}",
        "bad_y": f"NOT {bounds.accepts_y('get(point, 1)')}",
        "valid": bounds.accepts("point"),
    }
    event_points = events.selectExpr(
        "match_id",
        "id",
        """stack(4, 'start', location,
                    'pass_end', pass.end_location,
                    'shot_end', shot.end_location,
                    'carry_end', carry.end_location) AS (source, point)""",
    )
    frame_points = union_by_name(
        events.selectExpr(
            "match_id",
            "id",
            "'shot_frame' AS source",
            "shot.freeze_frame.location AS players",
        ),
        frames.selectExpr(
            "match_id",
            "event_uuid AS id",
            "'frame' AS source",
            "freeze_frame.location AS players",
        ),
    )
    # Count a frame's points without exploding them, so deduplication shuffles one row per frame, not per player.
    point_count_exprs = (
        f"int(({check}) IS TRUE) AS {name}" for name, check in checks.items()
    )
    array_count_exprs = (
        f"size(filter(players, point -> {check})) AS {name}"
        for name, check in checks.items()
    )
    point_counts = union_by_name(
        event_points.filter("point IS NOT NULL").selectExpr(
            "match_id", "id", "source", *point_count_exprs
        ),
        frame_points.filter("players IS NOT NULL").selectExpr(
            "match_id", "id", "source", *array_count_exprs
        ),
    )
    return (
        point_counts.distinct()
        .groupBy(F.expr("string(match_id) AS match_id"), "source")
        .agg(*(F.sum(name).alias(name) for name in checks))
        .filter("points > 0")
    )


def check_feed_completeness(
    matches: DataFrame, events: DataFrame, lineups: DataFrame, frames: DataFrame
) -> DataFrame:
    """Report record counts, orphan frames and missing 360 data for every match that appears in any feed."""
    listings = (
        flatten_match_versions(matches)
        .groupBy(*LISTING_KEY)
        .agg(
            F.max_by("has_published_frames", "last_updated").alias("promised"),
            F.max("last_updated").alias("listed"),
        )
    )
    # Grouping both feeds by event ID deduplicates them and matches frames to events in a single shuffle.
    event_frame_flags = (
        union_by_name(
            events.selectExpr("string(match_id) AS match_id", "id", "true AS is_event"),
            frames.selectExpr(
                "string(match_id) AS match_id", "event_uuid AS id", "true AS is_frame"
            ),
        )
        .groupBy("match_id", "id")
        .agg(*(F.max(flag).alias(flag) for flag in ("is_event", "is_frame")))
    )
    teams = lineups.selectExpr("string(match_id) AS match_id", "team_id").distinct()
    return (
        union_by_name(listings, event_frame_flags, teams)
        .groupBy("match_id")
        .agg(
            F.expr("count(listed) AS listings"),
            F.expr("count(is_event) AS event_count"),
            F.expr("count(team_id) AS lineup_teams"),
            F.expr("count(is_frame) AS frame_count"),
            F.expr("count_if(is_frame AND is_event IS NULL) AS orphan_frames"),
            F.expr(
                "max_by(promised, listed) IS TRUE AND count(is_frame) = 0 AS is_360_missing"
            ),
        )
    )


def audit_event_sequence(events: DataFrame) -> DataFrame:
    """Report duplicates, repeated and missing indexes, clock reversals and late-arriving events per match.

    An event is late if it was received after an event that follows it in match order.
    """
    event_columns = (
        "match_id",
        F.expr("id AS event_id"),
        "index",
        "period",
        "minute",
        "second",
        "received_at",
    )
    ordering = build_match_ordering(events)
    events_with_lookahead = add_running_aggregates(
        ordering.gathered(events)
        .groupBy(*event_columns)
        .agg(F.count("*").alias("copies")),
        ordering,
        following=RunningAggregate(
            F.min,
            "struct(index, event_id, struct(period, minute, second) AS clock)",
            ahead=True,
        ),
        overtaken_at=RunningAggregate(F.min, "received_at", ahead=True),
    )
    index_stats = events_with_lookahead.groupBy("match_id", "index").agg(
        F.expr("sum(copies) AS copies"),
        F.expr("count(*) AS holders"),
        F.expr(
            "count_if(following.clock < struct(period, minute, second)) AS reversals"
        ),
        F.expr("count_if(received_at > overtaken_at) AS late"),
    )
    return index_stats.groupBy(F.expr("string(match_id) AS match_id")).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(holders) AS event_count"),
        F.expr("count_if(holders > 1) AS repeated_indexes"),
        F.expr("greatest(max(index), 0) - count_if(index >= 1) AS missing_indexes"),
        F.expr("sum(reversals) AS clock_reversals"),
        F.expr("sum(late) AS late_events"),
    )


def lineup_audit(lineups: DataFrame) -> DataFrame:
    """Count starters, invalid entries and invalid position spells per match and team.

    A valid lineup has eleven starters and no invalid entries or spells. Otherwise, minutes played are unreliable.
    """
    players = lineups.selectExpr(
        "match_id", "team_id", "posexplode_outer(lineup) AS (entry, member)"
    )
    spells = players.selectExpr(
        "*", "posexplode_outer(member.positions) AS (number, spell)"
    ).select(
        "match_id",
        "team_id",
        "entry",
        "number",
        "member.player_id",
        is_starter("member.positions").alias("is_starter"),
        F.isnull("spell.to").alias("is_open"),
        parse_clock_seconds("spell.`from`").alias("start"),
        parse_clock_seconds("spell.`to`").alias("stop"),
    )
    is_first_entry_row = "entry IS NOT NULL AND coalesce(number, 0) = 0"
    metrics = {
        "entries": f"count_if({is_first_entry_row})",
        "entries_without_id": f"count_if({is_first_entry_row} AND player_id IS NULL)",
        "repeated_entries": f"count_if({is_first_entry_row} AND player_id IS NOT NULL) - count(DISTINCT player_id)",
        "starters": "count(DISTINCT if(is_starter, player_id, NULL))",
        "spells": "count(number)",
        "unreadable_spells": "count_if(number IS NOT NULL AND (start IS NULL OR (stop IS NULL AND NOT is_open)))",
        "reversed_spells": "count_if(stop < start)",
    }
    spells_by_team = spells.distinct().groupBy(
        F.expr("string(match_id) AS match_id"), "team_id"
    )
    return spells_by_team.agg(
        *(F.expr(expression).alias(name) for name, expression in metrics.items())
    )


def reconcile_scores(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each match's published score with the goals in its event feed."""
    facts = build_event_facts(events)
    team_goals = (
        deduplicate_events(facts.filter("is_goal"), "team_id")
        .groupBy("match_id", "team_id")
        .count()
    )
    goal_counts = union_by_name(
        team_goals, facts.select("match_id").distinct().selectExpr("*", "0L AS count")
    )
    side_expr = "CASE team_id WHEN home_team_id THEN 'home' WHEN away_team_id THEN 'away' ELSE 'other' END"
    goal_aggs = (
        F.expr(
            f"coalesce(sum(count) FILTER (WHERE {side_expr} = '{side}'), 0) AS {side}_goals"
        )
        for side in ("home", "away", "other")
    )
    totals = (
        attach(get_latest_matches(matches), goal_counts, ["match_id"], "left")
        .groupBy("match_id", "home_score", "away_score")
        .agg(*goal_aggs, F.expr("count(count) > 0 AS has_events"))
    )
    return totals.selectExpr(
        "* EXCEPT (has_events)",
        """CASE WHEN NOT has_events THEN 'no_events'
                WHEN home_score IS NULL OR away_score IS NULL THEN 'no_score'
                WHEN home_score = home_goals AND away_score = away_goals AND other_goals = 0 THEN 'agrees'
                ELSE 'differs' END AS status""",
    )
