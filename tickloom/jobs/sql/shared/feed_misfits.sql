-- uses: feed_values
-- The values of `readings` and `http_requests` lines that do not fit their declared column.
WITH declared AS (
    SELECT table_name, split_part(entry, ':', 1) AS column_name, split_part(entry, ':', 2) AS column_type
    FROM (
        SELECT 'readings' AS table_name, unnest(string_split(
            'reading_id:long device:symbol site:symbol ts:designated temperature:double humidity:double pulses:long '
            || 'rpm:int battery:short rssi:byte grade:char alarm:boolean note:string calibrated:date '
            || 'booted:timestamp frame:binary extra:json trace:uuid', ' ')) AS entry
        UNION ALL
        SELECT 'http_requests', unnest(string_split(
            'row_id:long host:symbol route:symbol status:short bytes_out:long latency_ms:double cached:boolean '
            || 'retries:byte tier:char trace:uuid ts:designated', ' '))
    )
), decoded AS (
    SELECT *, regexp_replace(text, '[\r\n]', '', 'g') AS unbroken,
           CASE WHEN kind = 'string'
                 AND regexp_full_match(unbroken, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN from_base64(unbroken) END AS bytes,
           try(decode(bytes)) AS json_text
    FROM feed_values JOIN declared USING (table_name, column_name)
)
SELECT line_id, table_name, place, column_name FROM decoded
WHERE CASE column_type
    WHEN 'int' THEN kind = 'long' AND whole BETWEEN -2147483648 AND 2147483647
    WHEN 'short' THEN kind = 'long' AND whole BETWEEN -32768 AND 32767
    WHEN 'byte' THEN kind = 'double' AND whole BETWEEN -128 AND 127
    WHEN 'date' THEN kind = 'double' AND whole BETWEEN -62135596800000 AND 253402300799999
    WHEN 'char' THEN kind IS DISTINCT FROM 'symbol' AND length(token) = 1
    WHEN 'uuid' THEN kind = 'string' AND regexp_full_match(text,
        '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
    WHEN 'binary' THEN bytes IS NOT NULL
    WHEN 'json' THEN json_valid(json_text)
        AND NOT regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
    ELSE kind = column_type
END IS NOT true
