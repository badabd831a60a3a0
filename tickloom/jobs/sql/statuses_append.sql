-- uses: stored_statuses
SELECT * EXCLUDE (built_ms) FROM stored_statuses
