SELECT application_name,
       CAST(rank() OVER (
           PARTITION BY application_name ORDER BY replication_order NULLS LAST, source_table_name NULLS LAST
       ) AS INTEGER) AS position,
       source_schema_name || '.' || source_table_name AS source_name,
       target_schema_name || '.' || source_table_name AS target_name,
       CASE WHEN customsql_ind = 'Y' THEN customsql_query ELSE 'SELECT * FROM ' || source_name END AS extract_sql,
       target_name IS NOT NULL
           AND count(*) OVER (PARTITION BY application_name, lower(target_name)) > 1 AS shared_target
FROM replication_control
WHERE active_ind = 'Y' AND application_name IS NOT NULL
