-- Distinct DOIs (null once) per group title.
SELECT group_title, count(*) AS total FROM (
  SELECT DISTINCT message.group_title AS group_title, message.doi AS doi FROM responses
) GROUP BY group_title
