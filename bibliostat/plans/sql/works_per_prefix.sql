-- Distinct DOIs (null once) per prefix.
SELECT prefix, count(*) AS works FROM (
  SELECT DISTINCT message.prefix AS prefix, message.doi AS doi FROM responses
) GROUP BY prefix
