-- uses: event_spine
SELECT * EXCLUDE (e), e.carry.end_location AS carry_end_location, e.end_x AS carry_end_x, e.end_y AS carry_end_y,
       e.distance AS carry_distance
FROM event_spine
WHERE event_type = 'Carry'
