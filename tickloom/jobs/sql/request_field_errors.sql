-- uses: request_misfits
SELECT row_id, column_name, column_type, value, place = min(place) OVER (PARTITION BY row_id) AS is_first
FROM request_misfits
