-- uses: event_spine
SELECT * EXCLUDE (e) FROM event_spine
