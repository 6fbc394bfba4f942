-- DOIs found in the free text of references without a usable DOI.
WITH r AS (SELECT message.doi AS doi, unnest(message.reference) AS ref FROM responses),
x AS (
  SELECT doi, ref.key AS key, regexp_extract(ref.unstructured, '(?i)(10\.\d{4,9}/\S+)', 1) AS found
  FROM r WHERE ref.doi IS NULL OR trim(ref.doi, ' ') = ''
)
SELECT doi, key, lower(regexp_replace(found, '[.,;)]+$', '')) AS extracted_doi FROM x WHERE found <> ''
