-- Pairs of group titles shared by named people.
WITH e AS (SELECT unnest(message.author) AS a, message.group_title AS g FROM responses
           WHERE message.author IS NOT NULL AND message.group_title IS NOT NULL),
k AS (SELECT DISTINCT coalesce(nullif(trim(coalesce(a.given, '') || coalesce(a.family, ''), ' '), ''), 'unknown') AS full_name, g FROM e)
SELECT x.g AS group_a, y.g AS group_b, count(*) AS people
FROM k x JOIN k y ON x.full_name = y.full_name AND x.g < y.g
WHERE x.full_name <> 'unknown' GROUP BY 1, 2
