SELECT url, count(line_no) AS file_hits, count(topic) AS topic_hits, count(*) AS hits
FROM (SELECT DISTINCT * FROM weblog_fields WHERE len(f) >= 5)
GROUP BY url
