WITH searched AS (
    SELECT *, 'Private Land - Parcel ID:[\s\v]*([^\n\r]*?)[\s\v]*- Legal Description:' AS sentence
    FROM authorizations
)
SELECT record_ord, authorization_id,
       regexp_extract(project_location, sentence, 1) AS raw_id,
       replace(raw_id, '-', '') AS clean_id,
       length(clean_id) = 9 AS nine_characters,
       CASE WHEN regexp_full_match(clean_id, '[0-9]{9}') THEN CAST(clean_id AS BIGINT) END AS pid
FROM searched
WHERE regexp_matches(project_location, sentence)
