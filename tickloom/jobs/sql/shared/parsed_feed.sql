-- The well-formed lines of the feed, with their sections as lists of `name=value`.
WITH matched AS (
    SELECT *, regexp_extract(
        line,
        '(?s)^([A-Za-z_]\w*)((?:,[A-Za-z_]\w*=(?:[^\\, \n]|\\.)*)*)'
            || '( [A-Za-z_]\w*=(?:"(?:[^\\"\n]|\\.)*"|[^\\", \n]+)'
            || '(?:,[A-Za-z_]\w*=(?:"(?:[^\\"\n]|\\.)*"|[^\\", \n]+))*)?(?: (-?\d+))?$',
        ['name', 'symbols', 'fields', 'digits']
    ) AS part
    FROM feed_lines
), listed AS (
    SELECT *, lower(part.name) AS table_name, try_cast(part.digits AS BIGINT) AS nanos,
           regexp_extract_all(coalesce(part.symbols, ''), '(?s),(\w+=(?:[^\\,]|\\.)*)', 1) AS symbols,
           regexp_extract_all(coalesce(part.fields, ''), '(?s)[ ,](\w+=(?:"(?:[^\\"]|\\.)*"|[^,]+))', 1) AS fields
    FROM matched
), named AS (
    SELECT *, [lower(split_part(pair, '=', 1)) FOR pair IN symbols || fields] || ['timestamp'] AS names FROM listed
)
SELECT line_id, received_at, sender, line, table_name, symbols, fields, nanos,
       coalesce(make_timestamp(nanos // 1000 - (nanos % 1000 < 0)::BIGINT), received_at) AS event_time
FROM named
WHERE table_name <> '' AND list_unique(names) = len(names) AND (coalesce(part.digits, '') = '' OR nanos IS NOT NULL)
