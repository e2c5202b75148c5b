-- uses: player_match_figures
SELECT * FROM player_match_figures
