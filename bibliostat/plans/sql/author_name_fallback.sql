-- Fallback key (trimmed name before 'unknown') of every author element with its position.
WITH r AS (
  SELECT message.doi AS doi, message.author AS au FROM responses WHERE len(message.author) > 0
), e AS (
  SELECT doi, p, au[p] AS a FROM (SELECT doi, au, unnest(range(1, len(au) + 1)) AS p FROM r)
)
SELECT doi, CAST(p AS INTEGER) AS position,
  coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''),
           nullif(trim(coalesce(a.name, ''), ' '), ''), 'unknown') AS full_name
FROM e
