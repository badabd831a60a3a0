-- Every field that a record type has at any depth, ignored ones aside, with its place, path and column name.
WITH RECURSIVE own AS (
    SELECT * FROM (SELECT type_name, generate_subscripts(fields, 1) AS i, unnest(fields) AS f FROM record_types)
    WHERE f.name IS DISTINCT FROM '-'
), walk AS (
    SELECT type_name, [i] AS place, f.field AS path, f.name AS column_name, [type_name] AS chain, f FROM own
    UNION ALL
    SELECT w.type_name, w.place || [o.i], w.path || '.' || o.f.field, w.f.prefix || o.f.name,
           w.chain || [o.type_name], o.f
    FROM walk w JOIN own o ON o.type_name = w.f.embeds
    WHERE w.f.type = 'embedded' AND NOT list_contains(w.chain, w.f.embeds)
)
SELECT type_name, place, path, column_name, f.type AS column_type,
       f.designated IS true AS designated, f.keep_zero IS true AS keep_zero, f.indexed IS true AS indexed,
       ((f.designated IS NOT true OR f.type = 'timestamp') AND (f.indexed IS NOT true OR f.type = 'symbol')
           AND CASE f.type
           WHEN 'embedded' THEN f.prefix <> '' AND NOT list_contains(chain, f.embeds)
               AND f.embeds IN (SELECT type_name FROM record_types)
           ELSE regexp_full_match(column_name, '[A-Za-z_]\w*') AND f.type IN (
               'boolean', 'byte', 'short', 'int', 'long', 'float', 'double', 'char', 'symbol', 'string', 'uuid',
               'binary', 'json', 'date', 'timestamp')
       END) IS true AS is_sound
FROM walk
