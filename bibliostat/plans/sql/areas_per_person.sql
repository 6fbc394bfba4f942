-- Sorted distinct group titles per person (personal key), most areas first.
WITH e AS (
  SELECT unnest(message.author) AS a, message.group_title AS g FROM responses
  WHERE message.author IS NOT NULL AND message.group_title IS NOT NULL
), k AS (
  SELECT DISTINCT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name, g
  FROM e
)
SELECT full_name, list_sort(list(g)) AS research_areas, CAST(count(*) AS INTEGER) AS total
FROM k GROUP BY full_name ORDER BY total DESC, full_name
