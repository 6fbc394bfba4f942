-- Every response flattened into the nine store columns.
SELECT message.doi AS doi, message.author AS author, message.institution AS inst,
  message.group_title AS groupTitle, message.created.date_time AS createdDate, message.prefix AS prefix,
  message.reference AS reference, message.link AS link, message.subtype AS subtype
FROM responses
