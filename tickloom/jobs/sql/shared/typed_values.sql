-- uses: feed_values
-- Every value with the type of its column: the first kind that the column shows, in arrival order.
SELECT *, arg_min(kind, (received_at, line_id)) OVER (PARTITION BY table_name, column_name) AS column_type
FROM feed_values
