-- uses: type_fields, checked_types
-- For records of a valid type, each column's text, whether it fits, and whether it is present.
WITH texts AS (
    SELECT record_id, c.*, nullif([cell FOR cell IN cells IF cell.path = c.path][1].value, '') AS text
    FROM batch_records JOIN checked_types USING (type_name) JOIN type_fields c USING (type_name)
    WHERE valid AND column_type <> 'embedded'
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '-?\d+') THEN try_cast(text AS BIGINT) END AS whole,
           CASE WHEN NOT regexp_full_match(text, '-?\d+(\.\d+)?([eE][-+]?\d+)?') THEN NULL
                WHEN column_type = 'float' THEN text::FLOAT::DOUBLE ELSE text::DOUBLE END AS number,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z')
                THEN try_cast(text AS TIMESTAMP) END AS moment
    FROM texts WHERE text IS NOT NULL
)
SELECT *,
       CASE WHEN column_type = 'byte' THEN whole BETWEEN -128 AND 127
            WHEN column_type = 'short' THEN whole BETWEEN -32768 AND 32767
            WHEN column_type = 'int' THEN whole BETWEEN -2147483648 AND 2147483647
            WHEN column_type = 'long' THEN whole IS NOT NULL
            WHEN column_type IN ('float', 'double') THEN number IS NOT NULL
            WHEN column_type = 'boolean' THEN text IN ('true', 'false')
            WHEN column_type = 'char' THEN regexp_full_match(text, '[^ ,="\\\r\n]')
            WHEN column_type = 'uuid' THEN regexp_full_match(text,
                '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
            WHEN column_type IN ('date', 'timestamp') THEN year(moment) BETWEEN 1678 AND 2261 OR moment = '0001-01-01'
            ELSE true END IS true AS fits,
       (keep_zero AND NOT designated) OR CASE
            WHEN column_type IN ('byte', 'short', 'int', 'long', 'float', 'double') THEN number <> 0
            WHEN column_type = 'boolean' THEN text = 'true'
            WHEN column_type IN ('date', 'timestamp') THEN moment <> '0001-01-01'
            ELSE true END AS is_present
FROM typed
