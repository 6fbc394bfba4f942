SELECT norm_title, count(*) AS total
FROM (
    SELECT DISTINCT lower(regexp_replace(message.group_title, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g')) AS norm_title,
           message.doi AS doi
    FROM responses
)
GROUP BY norm_title
