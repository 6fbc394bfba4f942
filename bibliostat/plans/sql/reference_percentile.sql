-- Median of references per person: the count at rank ceil(0.5 n), null when empty.
WITH a AS (
  SELECT message.doi AS doi, unnest(message.author) AS a, message.reference AS refs FROM responses
), k AS (
  SELECT doi, coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''),
                       nullif(trim(coalesce(a.name, ''), ' '), ''), 'unknown') AS full_name, refs
  FROM a
), t AS (
  SELECT DISTINCT full_name, doi, cited_doi FROM (
    SELECT full_name, doi, unnest(refs).doi AS cited_doi FROM k WHERE full_name <> 'unknown')
  WHERE cited_doi IS NOT NULL AND trim(cited_doi, ' ') <> ''
), pp AS (
  SELECT full_name, count(*) AS total_references FROM t GROUP BY full_name
), r AS (
  SELECT total_references, row_number() OVER (ORDER BY total_references) AS rk, count(*) OVER () AS n FROM pp
)
SELECT (SELECT max(total_references) FROM r WHERE rk = greatest(1, CAST(ceil(0.5 * n) AS BIGINT))) AS total_references
