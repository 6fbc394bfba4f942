-- Distinct DOIs per collective author name.
WITH e AS (SELECT message.doi AS doi, unnest(message.author) AS a FROM responses)
SELECT trim(a.name, ' ') AS name, count(DISTINCT coalesce(doi, chr(0) || 'null')) AS works
FROM e
WHERE coalesce(trim(a.given, ' '), '') = '' AND coalesce(trim(a.family, ' '), '') = ''
  AND coalesce(trim(a.name, ' '), '') <> ''
GROUP BY 1
