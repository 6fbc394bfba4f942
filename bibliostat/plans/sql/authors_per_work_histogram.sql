-- Records per number of author elements (null or empty array: 0).
SELECT CAST(coalesce(len(message.author), 0) AS INTEGER) AS authors, count(*) AS records
FROM responses GROUP BY 1
