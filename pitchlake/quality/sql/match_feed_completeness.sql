-- uses: distinct_events, distinct_frames, squad_entries, latest_matches
WITH known AS (
    SELECT match_id FROM latest_matches UNION SELECT match_id FROM distinct_events
    UNION SELECT match_id FROM squad_entries UNION SELECT match_id FROM distinct_frames
), counted AS (
    SELECT match_id,
        (SELECT count(DISTINCT (competition.competition_id, season.season_id))
         FROM raw_matches AS m WHERE m.match_id::VARCHAR = known.match_id) AS listings,
        (SELECT count(*) FROM distinct_events AS e WHERE e.match_id = known.match_id) AS event_count,
        (SELECT count(DISTINCT team_id) FROM squad_entries AS s WHERE s.match_id = known.match_id) AS lineup_teams,
        (SELECT count(*) FROM distinct_frames AS f WHERE f.match_id = known.match_id) AS frame_count,
        (SELECT count(*)
         FROM distinct_frames AS f ANTI JOIN distinct_events AS e ON e.match_id = f.match_id AND e.id = f.event_id
         WHERE f.match_id = known.match_id) AS orphan_frames
    FROM known
)
SELECT counted.*, (match_status_360 = 'available' AND frame_count = 0) IS TRUE AS is_360_missing
FROM counted LEFT JOIN latest_matches USING (match_id)
