-- Links and distinct DOIs per (content type, intended application).
WITH l AS (SELECT message.doi AS doi, unnest(message.link) AS l FROM responses)
SELECT l.content_type AS content_type, l.intended_application AS intended_application,
       count(*) AS links, count(DISTINCT coalesce(doi, chr(0) || 'null')) AS works
FROM l WHERE l IS NOT NULL GROUP BY 1, 2
