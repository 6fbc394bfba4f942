-- Works and distinct co-authors per named person.
WITH pw AS (
  SELECT DISTINCT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name, doi
  FROM (SELECT message.doi AS doi, unnest(message.author) AS a FROM responses WHERE message.doi IS NOT NULL)
), n AS (SELECT * FROM pw WHERE full_name <> 'unknown')
SELECT x.full_name, count(DISTINCT x.doi) AS works,
  count(DISTINCT y.full_name) FILTER (WHERE y.full_name <> x.full_name) AS coauthors
FROM n x JOIN n y ON x.doi = y.doi GROUP BY x.full_name
