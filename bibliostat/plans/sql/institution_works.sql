-- Distinct record DOIs per institution name and per affiliation name.
WITH n AS (
  SELECT 'institution' AS source, unnest(message.institution).name AS name, message.doi AS doi FROM responses
  UNION ALL
  SELECT 'affiliation', unnest(a.affiliation).name, doi FROM (
    SELECT unnest(message.author) AS a, message.doi AS doi FROM responses)
)
SELECT source, name, count(DISTINCT coalesce(doi, chr(0) || 'null')) AS works
FROM n WHERE name IS NOT NULL GROUP BY source, name
