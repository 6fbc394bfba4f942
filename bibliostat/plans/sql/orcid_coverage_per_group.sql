-- Author elements, with ORCID, and authenticated, per group.
WITH e AS (SELECT message.group_title AS g, unnest(message.author) AS a FROM responses)
SELECT g AS group_title, count(*) AS authorships,
  count(*) FILTER (WHERE a.orcid IS NOT NULL) AS with_orcid,
  count(*) FILTER (WHERE a.authenticated_orcid) AS authenticated
FROM e WHERE a IS NOT NULL GROUP BY g
