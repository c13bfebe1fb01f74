SELECT line_text AS record_text, count(line_no) AS socket_count, count(topic) AS topic_count
FROM (SELECT DISTINCT * FROM access_fields WHERE line_text IS NOT NULL)
GROUP BY line_text
HAVING socket_count <> topic_count
