-- uses: time_played
SELECT *, seconds_played / 60 AS minutes_played FROM time_played
