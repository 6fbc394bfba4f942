-- Personal keys carried by two or more ORCIDs.
WITH e AS (SELECT unnest(message.author) AS a FROM responses),
k AS (
  SELECT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name, a.orcid AS orcid FROM e
)
SELECT full_name, list_sort(list(DISTINCT orcid) FILTER (WHERE orcid IS NOT NULL)) AS orcids, count(*) AS authorships
FROM k WHERE full_name <> 'unknown' GROUP BY full_name HAVING count(DISTINCT orcid) >= 2
