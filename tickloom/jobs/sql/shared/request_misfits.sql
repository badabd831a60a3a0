-- Every value of a web request that does not fit the text form of its column.
WITH cells AS (
    SELECT row_id, unnest(range(8)) AS place,
           unnest(['status', 'bytes_out', 'latency_ms', 'cached', 'retries', 'tier', 'trace', 'ts']) AS column_name,
           unnest(['short', 'long', 'double', 'boolean', 'byte', 'char', 'uuid', 'timestamp']) AS column_type,
           unnest([status, bytes_out, latency_ms, cached, retries, tier, trace, ts]) AS value
    FROM request_rows
)
SELECT * FROM cells
WHERE value <> '' AND CASE column_type
    WHEN 'byte' THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS TINYINT) IS NOT NULL
    WHEN 'short' THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS SMALLINT) IS NOT NULL
    WHEN 'long' THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
    WHEN 'double' THEN regexp_full_match(value, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
    WHEN 'boolean' THEN value IN ('true', 'false')
    WHEN 'char' THEN regexp_full_match(value, '[^ ,="\\\r\n]')
    WHEN 'uuid' THEN regexp_full_match(value, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
    ELSE regexp_full_match(value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z')
        AND (year(try_cast(value AS TIMESTAMP)) BETWEEN 1678 AND 2261 OR try_cast(value AS TIMESTAMP) = '0001-01-01')
END IS NOT true
