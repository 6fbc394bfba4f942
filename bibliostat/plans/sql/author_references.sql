-- Distinct (person by fallback key, citing DOI, usable cited DOI) triples.
WITH a AS (
  SELECT message.doi AS doi, unnest(message.author) AS a, message.reference AS refs FROM responses
), k AS (
  SELECT doi, coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''),
                       nullif(trim(coalesce(a.name, ''), ' '), ''), 'unknown') AS full_name, refs
  FROM a
), t AS (
  SELECT full_name, doi, unnest(refs).doi AS cited_doi FROM k WHERE full_name <> 'unknown'
)
SELECT DISTINCT full_name, doi, cited_doi FROM t
WHERE cited_doi IS NOT NULL AND trim(cited_doi, ' ') <> ''
