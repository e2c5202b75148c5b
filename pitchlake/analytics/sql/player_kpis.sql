-- uses: player_match_figures, time_played
SELECT figures.*, minutes_played, passes / nineties AS passes_per90, shots / nineties AS shots_per90,
       goals / nineties AS goals_per90, xg / nineties AS xg_per90,
       defensive_actions / nineties AS defensive_actions_per90
FROM player_match_figures AS figures
JOIN (
    SELECT match_id, player_id, seconds_played / 60 AS minutes_played, nullif(seconds_played, 0) / 5400 AS nineties
    FROM time_played
) USING (match_id, player_id)
