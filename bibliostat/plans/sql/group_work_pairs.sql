-- Distinct (group title, DOI) pairs, nulls as values.
SELECT DISTINCT message.group_title AS group_title, message.doi AS doi FROM responses
