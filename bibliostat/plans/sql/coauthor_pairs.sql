-- Pairs of named people with the number of DOIs they share.
WITH pw AS (
  SELECT DISTINCT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name, doi
  FROM (SELECT message.doi AS doi, unnest(message.author) AS a FROM responses WHERE message.doi IS NOT NULL)
), n AS (SELECT * FROM pw WHERE full_name <> 'unknown')
SELECT x.full_name AS person_a, y.full_name AS person_b, count(*) AS works
FROM n x JOIN n y ON x.doi = y.doi AND x.full_name < y.full_name GROUP BY 1, 2
