-- Each successful pass and carry with the threat that it added.
-- uses: cell_threats
SELECT match_id, id AS event_id, kind AS event_type, team.id AS team_id, player.id AS player_id,
       here.xt AS xt_start, there.xt AS xt_end, there.xt - here.xt AS xt_added
FROM threat_actions AS a
JOIN cell_threats AS here ON here.cell = a.cell
JOIN cell_threats AS there ON there.cell = a.end_cell
