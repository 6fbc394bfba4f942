-- Distinct DOIs where a named person is the first author.
WITH e AS (SELECT message.doi AS doi, unnest(message.author) AS a FROM responses)
SELECT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name, count(DISTINCT coalesce(doi, chr(0) || 'null')) AS first_author_works
FROM e WHERE a.sequence = 'first' AND coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') <> 'unknown' GROUP BY 1
