"""Test the silver table transformations on handwritten rows."""

from pitchlake.operators.cleaning import INSERTED_AT, UPDATED_AT
from pitchlake.plans import silver_tables as tables
from pitchlake.plans.silver import apply_frame_corrections, refresh_silver
from tests.builders import (
    KICK_OFF,
    NEXT_DAY,
    make_frame_player,
    make_bronze_df,
    make_event,
    make_frame,
    make_lineup,
    make_squad_member,
    make_spell,
    values,
)


def test_pass_flags_use_cleaned_coordinates_and_ignore_completion(spark):
    events_df = make_bronze_df(
        spark,
        "raw_events",
        make_event(1, "Pass", {"end_location": [110, 40], "outcome": {"name": "Out"}}),
        make_event(2, "Pass", {"end_location": [300, 40]}),
        make_event(3, "Pass", location=[90, 40]),
        make_event(4, "pass"),
    )
    flag_columns = (
        "is_pass_complete",
        "is_pass_to_final_third",
        "is_pass_into_penalty_box",
        "pass_goal_assist",
    )
    assert values(
        tables.build_passes(events_df), "index", "pass_outcome_name", *flag_columns
    ) == [
        (1, "Out", False, True, True, False),
        (2, "Complete", True, None, None, False),
        (3, "Complete", True, False, None, False),
    ]


def test_shot_distance_is_measured_to_end_location(spark):
    goal_event = make_event(
        1, "Shot", {"end_location": [63, 44, 200], "outcome": {"name": "Goal"}}
    )
    shots_df = tables.shots(
        make_bronze_df(
            spark, "raw_events", goal_event, goal_event, make_event(2, "Shot")
        )
    )
    assert values(shots_df, "index", "is_goal", "shot_distance", "shot_end_z") == [
        (1, True, 5, 200),
        (2, None, None, 0),
    ]


def test_shot_freeze_frames_keep_raw_values_and_deduplicate_players(spark):
    keeper = {"player": {"id": 7}, "position": {"id": 1}, "location": [300, 40]}
    shot_with_frame = make_event(
        1, "Shot", {"freeze_frame": [keeper, {**keeper, "location": [1, 1]}]}
    )
    players_df = tables.shot_freeze_frames(
        make_bronze_df(spark, "raw_events", shot_with_frame, make_event(2, "Shot"))
    )
    assert values(
        players_df, "index", "freeze_player_id", "is_keeper", "is_teammate", "freeze_x"
    ) == [
        (1, 7, True, None, 300),
        (2, None, None, None, None),
    ]


def test_schema_drift_adds_missing_fields_and_keeps_new_fields(spark):
    events_df = spark.sql(
        """SELECT 43 competition_id, 1 season_id, '1' match_id, 'a' id, struct('50/50' name) type,
                  struct(struct('Won' name) outcome, true counterpress) `50_50`"""
    )
    payload_columns = (
        "fifty_fifty_outcome_name",
        "fifty_fifty_counterpress",
        "duel_outcome_name",
        "block_deflection",
    )
    assert values(tables.build_defensive_actions(events_df), *payload_columns) == [
        ("Won", True, None, False)
    ]


def test_match_with_multiple_listings_resolves_to_one_competition_and_season(spark):
    listing_dfs = [
        make_bronze_df(spark, "raw_events", make_event(1), competition=c, season=s)
        for c, s in [(43, 9), (2, 1), (2, 3)]
    ]
    result_df = tables.build_base_events(
        listing_dfs[0].union(listing_dfs[1]).union(listing_dfs[2])
    )
    assert values(result_df, "competition_id", "season_id") == [(2, 3)]


def test_substitutes_have_starting_position_but_are_not_starters(spark):
    lineup = make_lineup(
        make_squad_member(1, make_spell("00:00", start_reason="Starting XI")),
        make_squad_member(
            2,
            make_spell("60:00", position=9),
            make_spell("70:00", start_reason="Starting XI"),
        ),
        make_squad_member(3),
    )
    result_df = tables.match_lineups(
        make_bronze_df(
            spark,
            "raw_lineups",
            lineup,
            make_lineup(make_squad_member(1), team=2),
            make_lineup(team=3),
        )
    )
    assert values(
        result_df,
        "player_id",
        "team_id",
        "has_played",
        "is_starter",
        "starting_position_id",
    ) == [
        (None, 3, False, False, None),
        (1, 1, True, True, 5),
        (2, 1, True, False, 9),
        (3, 1, False, False, None),
    ]


def test_spell_deduplication_is_independent_of_input_order(spark):
    spells = [
        make_spell("00:00"),
        make_spell("00:00", "80:00"),
        make_spell("00:00", "45:00"),
    ]
    lineup = make_lineup(
        make_squad_member(1, *spells),
        make_squad_member(2, *reversed(spells)),
        make_squad_member(3),
    )
    result_df = tables.position_spells(make_bronze_df(spark, "raw_lineups", lineup))
    assert values(result_df, "player_id", "to_time") == [(1, "45:00"), (2, "45:00")]


def test_upsert_preserves_insert_timestamp_and_deletes_no_rows(spark, warehouse):
    table_names = ["silver_pass", "silver_360_frames"]
    refresh_silver(
        warehouse,
        {"events": make_bronze_df(spark, "raw_events", make_event(1), make_event(2))},
        table_names,
        loaded_at=KICK_OFF,
    )
    corrections_df = make_bronze_df(
        spark,
        "raw_events",
        make_event(1, "Carry"),
        make_event(2, player=8),
        make_event(3),
    )
    report = refresh_silver(
        warehouse,
        {"events": corrections_df},
        table_names,
        loaded_at=NEXT_DAY,
        check_keys=True,
    )
    assert (report.refreshed, report.without_feed) == (
        ["silver_pass"],
        ["silver_360_frames"],
    )

    passes_df = warehouse.read("silver_pass")
    assert passes_df.columns[-4:] == [
        "_bronze_file_path",
        INSERTED_AT,
        UPDATED_AT,
        "_source_pipeline",
    ]
    day_exprs = (f"day({INSERTED_AT})", f"day({UPDATED_AT})")
    assert values(passes_df, "index", "player_id", *day_exprs) == [
        (1, 1, 1, 1),
        (2, 8, 1, 2),
        (3, 1, 2, 2),
    ]


def test_shorter_frame_correction_leaves_trailing_players_unchanged(spark, warehouse):
    frames_df = make_bronze_df(
        spark,
        "raw_frames",
        make_frame(1, make_frame_player(1, 1), make_frame_player(2, 2)),
        make_frame(2),
    )
    refresh_silver(warehouse, {"three_sixty": frames_df})
    versions = [
        make_frame(1, make_frame_player(8, 8), correction_id=2),
        make_frame(1, make_frame_player(9, 99), correction_id=1, received_at=NEXT_DAY),
    ]
    apply_frame_corrections(
        warehouse,
        make_bronze_df(
            spark, "frame_corrections", *versions, make_frame(2, correction_id=3)
        ),
    )
    assert values(
        warehouse.read("silver_360_frames"),
        "event_id",
        "player_track_id",
        "player_x",
        "player_y",
    ) == [
        ("e1", 0, 9, None),
        ("e1", 1, 2, 2),
        ("e2", None, None, None),
    ]
