-- Responses per status and message type.
SELECT status, message_type, count(*) AS responses, count(message) AS with_message,
  count(message.doi) AS with_doi
FROM responses GROUP BY 1, 2
