-- Works per group as read back from CSV: empty titles read back as null.
SELECT nullif(group_title, '') AS group_title, total FROM (
  SELECT group_title, count(*) AS total FROM (
    SELECT DISTINCT message.group_title AS group_title, message.doi AS doi FROM responses
  ) GROUP BY group_title
)
