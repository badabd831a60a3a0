-- uses: parsed_feed
-- One row per value of a well-formed line, with its kind and its readings as text, integer and number.
WITH pairs AS (
    SELECT line_id, received_at, table_name, event_time, len(symbols) AS n_symbols,
           unnest(symbols || fields) AS pair, generate_subscripts(symbols || fields, 1) AS place
    FROM parsed_feed
), tokens AS (
    SELECT *, lower(split_part(pair, '=', 1)) AS column_name, substr(pair, strpos(pair, '=') + 1) AS token,
           place <= n_symbols AS is_symbol
    FROM pairs
)
SELECT line_id, received_at, table_name, event_time, place, column_name, token,
       regexp_replace(CASE WHEN is_symbol THEN token WHEN token[1] = '"' THEN token[2:-2] END, '(?s)\\(.)', '\1', 'g')
           AS text,
       CASE WHEN NOT is_symbol THEN try_cast(regexp_extract(token, '^(-?\d+)[it]?$', 1) AS BIGINT) END AS whole,
       CASE WHEN is_symbol THEN 'symbol'
            WHEN token[1] = '"' THEN 'string'
            WHEN token IN ('t', 'f', 'true', 'false') THEN 'boolean'
            WHEN token[-1] = 'i' AND whole IS NOT NULL THEN 'long'
            WHEN token[-1] = 't' AND whole BETWEEN -62135596800000000 AND 253402300799999999 THEN 'timestamp'
            WHEN regexp_full_match(token, '-?\d+(\.\d+)?([eE][-+]?\d+)?|NaN|[-+]Inf') THEN 'double' END AS kind,
       CASE WHEN kind = 'double' THEN token::DOUBLE END AS number
FROM tokens
