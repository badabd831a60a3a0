-- uses: declared_lines
SELECT table_name, v[if(table_name = 'readings', 'reading_id', 'row_id')].whole AS id,
       v[if(table_name = 'readings', 'device', 'host')].text AS series, event_time AS ts,
       v[if(table_name = 'readings', 'temperature', 'latency_ms')].number AS measure
FROM declared_lines
