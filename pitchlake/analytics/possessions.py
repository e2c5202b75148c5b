"""Possession analytics: sequence summaries, passing motifs, assists and xG attribution."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pitchlake.analytics.facts import (
    build_match_ordering,
    get_measure_input_columns,
    build_measures,
    deduplicate_events,
)
from pitchlake.analytics.passing import IS_NETWORK_PASS
from pitchlake.operators.ordered import (
    BLOCK_COLUMN,
    GroupOrdering,
    RunningAggregate,
    add_block_ids,
    add_lookback_columns,
    add_running_aggregates,
)

POSSESSION_KEY = ("match_id", "possession_id")

_COUNT_MEASURES = ("event_count", "passes", "shots", "goals")


def possession_sequences(facts: DataFrame) -> DataFrame:
    """Return one row per possession with its team, duration, first and last x coordinates and outcome.

    Skewed possessions are pre-aggregated in blocks to limit row size: the merged row holds little more than
    the array of event types.
    """
    ordering = build_match_ordering(facts, "possession_id")
    block_summaries = _summarise_blocks(facts, ordering)
    summaries = (
        block_summaries
        if ordering.crowded is None
        else _merge_block_summaries(block_summaries)
    )
    return summaries.selectExpr(
        "*", "filter(ends, e -> e.team = holder) AS own_ends"
    ).selectExpr(
        *POSSESSION_KEY,
        "holder AS team_id",
        "first_index",
        "last_index",
        "event_count",
        "passes AS pass_count",
        "last_clock - first_clock AS duration_seconds",
        "try_element_at(own_ends, 1).first_x AS first_x",
        "try_element_at(own_ends, -1).last_x AS last_x",
        "shots > 0 AS has_shot",
        "goals > 0 AS has_goal",
        "event_types",
    )


def _summarise_blocks(facts: DataFrame, ordering: GroupOrdering) -> DataFrame:
    """Aggregate events to one row per possession block. ``ends`` holds each team's first and last x in the block."""
    detail_columns = ("possession_team_id", "team_id", "start_x", "event_type")
    required_columns = (
        "possession_id",
        "index",
        "clock",
        *detail_columns,
        *get_measure_input_columns(*_COUNT_MEASURES),
    )
    blocks = (
        add_block_ids(
            deduplicate_events(ordering.gathered(facts), *required_columns), ordering
        )
        .groupBy(*POSSESSION_KEY, BLOCK_COLUMN)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*ordering.order, *detail_columns))
            ).alias("steps"),
            F.min("index").alias("first_index"),
            F.max("index").alias("last_index"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
            *build_measures(*_COUNT_MEASURES),
        )
    )
    steps_by_team_sql = """transform(array_distinct(steps.team_id),
        team -> filter(steps, s -> s.team_id = team AND s.start_x IS NOT NULL))"""
    endpoints_sql = f"""transform(filter({steps_by_team_sql}, own -> size(own) > 0),
        own -> struct(own[0].team_id AS team, own[0].start_x AS first_x, element_at(own, -1).start_x AS last_x))"""
    return blocks.selectExpr(
        "* EXCEPT (steps)",
        "get(array_compact(steps.possession_team_id), 0) AS holder",
        "array_compact(steps.event_type) AS event_types",
        f"{endpoints_sql} AS ends",
    )


def _merge_block_summaries(block_summaries: DataFrame) -> DataFrame:
    """Merge block summaries into one row per possession."""
    possessions = block_summaries.groupBy(*POSSESSION_KEY).agg(
        F.sort_array(
            F.collect_list(F.struct(BLOCK_COLUMN, "holder", "ends", "event_types"))
        ).alias("blocks"),
        *(F.min(name).alias(name) for name in ("first_index", "first_clock")),
        *(F.max(name).alias(name) for name in ("last_index", "last_clock")),
        *(F.sum(name).alias(name) for name in _COUNT_MEASURES),
    )
    return possessions.selectExpr(
        "* EXCEPT (blocks)",
        "get(array_compact(blocks.holder), 0) AS holder",
        "flatten(blocks.event_types) AS event_types",
        "flatten(blocks.ends) AS ends",
    )


def pass_motifs(facts: DataFrame) -> DataFrame:
    """Compute each team's distribution of three-pass motifs by player sequence: ABAB, ABAC, ABCA, ABCB, ABCD."""
    # Ineligible passes are set to null rather than filtered out, so that they break the chain.
    chain_pass_sql = f"if({IS_NETWORK_PASS} AND player_id != recipient_id, struct(team_id, player_id, recipient_id), NULL)"
    ordering = build_match_ordering(facts, "possession_id")
    passes = deduplicate_events(
        ordering.gathered(facts.filter("is_pass")),
        "index",
        "possession_id",
        f"{chain_pass_sql} AS third",
    )

    def lag_previous_passes(window: WindowSpec) -> dict[str, Column]:
        return {
            "first": F.lag("third", 2).over(window),
            "second": F.lag("third", 1).over(window),
        }

    chains = add_lookback_columns(passes, ordering, 2, lag_previous_passes).filter(
        """first.team_id = third.team_id AND second.team_id = third.team_id
           AND first.recipient_id = second.player_id AND second.recipient_id = third.player_id"""
    )
    motif_sql = """CASE WHEN third.player_id = first.player_id
                        THEN if(third.recipient_id = second.player_id, 'ABAB', 'ABAC')
                    WHEN third.recipient_id = first.player_id THEN 'ABCA'
                    WHEN third.recipient_id = second.player_id THEN 'ABCB'
                    ELSE 'ABCD' END AS motif"""
    return (
        chains.groupBy("third.team_id", F.expr(motif_sql))
        .agg(F.count("*").alias("chain_count"))
        .selectExpr(
            "*", "chain_count / sum(chain_count) OVER (PARTITION BY team_id) AS share"
        )
    )


def goal_assists(facts: DataFrame) -> DataFrame:
    """Match each completed pass flagged as an assist to its team's next goal in the same possession, if any."""
    ordering = build_match_ordering(facts, "possession_id", "team_id")
    assists_and_goals = ordering.gathered(
        facts.filter(
            "(is_assist AND is_completed_pass) OR (is_goal AND team_id IS NOT NULL)"
        )
    )
    events = deduplicate_events(
        assists_and_goals,
        "index",
        "possession_id",
        "team_id",
        "team_name",
        "player_id",
        "is_goal",
        "xg",
    )
    next_goal = RunningAggregate(
        F.min, "if(is_goal, struct(index, event_id, player_id, xg), NULL)", ahead=True
    )
    return (
        add_running_aggregates(events, ordering, goal=next_goal)
        .filter("NOT is_goal")
        .selectExpr(
            "match_id",
            "event_id",
            "team_id",
            "team_name",
            "player_id AS passer_id",
            "goal.event_id AS goal_event_id",
            "goal.player_id AS scorer_id",
            "goal.xg AS goal_xg",
        )
    )


def xg_chain(facts: DataFrame) -> DataFrame:
    """Attribute each attack's total expected goals to every player who passed, carried or shot in it.

    ``xg_buildup`` excludes attacks in which the player took a shot.
    """
    attack_window = "PARTITION BY match_id, possession_id, team_id"
    actions = facts.filter("(is_pass OR is_carry OR is_shot) AND team_id IS NOT NULL")
    player_attack_totals = (
        deduplicate_events(
            actions, "possession_id", "team_id", "player_id", "is_shot", "xg"
        )
        .groupBy(*POSSESSION_KEY, "team_id", "player_id")
        .agg(*build_measures("shots", "xg"))
        .selectExpr(
            "*",
            f"sum(shots) OVER ({attack_window}) AS attack_shots",
            f"sum(xg) OVER ({attack_window}) AS attack_xg",
        )
    )
    return (
        player_attack_totals.filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(
            F.expr("count(*) AS attacks"),
            F.expr("count_if(attack_shots > 0) AS shot_attacks"),
            F.expr("sum(attack_xg) AS xg_chain"),
            F.expr("sum(if(shots = 0, attack_xg, 0D)) AS xg_buildup"),
        )
    )
