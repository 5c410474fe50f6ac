WITH names AS (
    SELECT regexp_extract_all(lower(nfc_normalize(geographical_name)), '[\p{L}\p{Nd}]+') AS phrase,
           min(src_ord) AS place_ord, arg_min(geographical_name, src_ord) AS place_name
    FROM place_names
    GROUP BY phrase
),
starts AS (
    SELECT record_ord, words, CAST(unnest(range(1, len(words) + 1)) AS INTEGER) AS word_position
    FROM (
        SELECT record_ord, regexp_extract_all(lower(nfc_normalize(project_location)), '[\p{L}\p{Nd}]+') AS words
        FROM authorizations
    )
),
mentions AS (
    SELECT record_ord, word_position, CAST(len(phrase) AS INTEGER) AS word_count, place_ord, place_name
    FROM starts
    JOIN names ON words[word_position] = phrase[1]
    WHERE list_slice(words, word_position, word_position + len(phrase) - 1) = phrase
)
SELECT *
FROM mentions AS mention
WHERE NOT EXISTS (
    SELECT 1
    FROM mentions AS longer
    WHERE longer.record_ord = mention.record_ord
      AND longer.word_count > mention.word_count
      AND longer.word_position <= mention.word_position
      AND longer.word_position + longer.word_count >= mention.word_position + mention.word_count
)
