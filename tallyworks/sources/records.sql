-- The parsed records that the other statements build on. Trimming the delimiter on the right drops
-- empty fields at the end.
WITH employee_fields AS (
    SELECT *, string_split(rtrim(line_text, ','), ',') AS f FROM emp_lines
), employees AS (
    SELECT line_no, f[1] AS eno, f[2] AS ename, f[3] AS esex, f[4] AS dno FROM employee_fields WHERE len(f) >= 4
), department_fields AS (
    SELECT *, string_split(rtrim(line_text, ','), ',') AS f FROM dept_lines
), departments AS (
    SELECT line_no, f[1] AS dno, f[2] AS dname, f[3] AS daddr FROM department_fields WHERE len(f) >= 3
), people_fields AS (
    SELECT *, string_split(rtrim(line_text, '|'), '|') AS f,
        try_cast(regexp_extract(f[3], '^[+-]?[0-9]+$') AS INTEGER) AS age
    FROM people_lines
), deliveries AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN json_extract_string(msg_value, '$.payload') END AS payload
    FROM broker_messages
), messages AS (
    SELECT DISTINCT * FROM deliveries
), weblog_fields AS (
    -- Lines of the archive have a line_no, payloads of the topic have a topic.
    SELECT *, string_split(rtrim(line_text, ' '), ' ') AS f, f[4] AS client, f[5] AS url,
        split_part(f[6], 'm', 1) AS latency_text,
        try_cast(regexp_extract(latency_text, '^[+-]?[0-9]+$') AS INTEGER) AS latency_ms,
        try_cast(regexp_extract(f[8], '^[+-]?[0-9]+$') AS INTEGER) AS size_bytes,
        regexp_extract(f[1] || ' ' || f[2], '^(\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d)(\D|$)', 1) AS written,
        CASE WHEN written >= '1900' THEN try_strptime(written, '%Y-%m-%d %H:%M') END AS requested_at,
        requested_at::DATE AS log_date
    FROM (FROM weblog_lines UNION ALL BY NAME SELECT *, payload AS line_text FROM deliveries WHERE topic = 'weblog')
), all_requests AS (
    FROM weblog_fields WHERE requested_at IS NOT NULL AND starts_with(url, '/') AND latency_ms IS NOT NULL
), requests AS (
    FROM all_requests WHERE topic IS NULL
), request_deliveries AS (
    FROM all_requests WHERE topic IS NOT NULL
), guarded_latencies AS (
    SELECT line_no, if(malformed, 'NAN', url) AS url, if(malformed, 1, latency_ms) AS latency_ms
    FROM (SELECT *, len(f) < 6 OR NOT starts_with(url, '/') OR latency_text = '' AS malformed FROM weblog_fields)
    WHERE topic IS NULL AND (malformed OR latency_ms IS NOT NULL)
), links AS (
    SELECT from_url, url AS to_url, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
    FROM (
        SELECT url, requested_at, lag(url) OVER clicks AS from_url, lag(requested_at) OVER clicks AS left_at
        FROM requests WINDOW clicks AS (PARTITION BY client ORDER BY requested_at, line_no)
    )
    WHERE requested_at <= left_at + INTERVAL 30 MINUTE
    GROUP BY from_url, url
), access_fields AS (
    SELECT *, string_split(rtrim(line_text, ','), ',') AS f,
        f[1] AS open_id, f[2] AS user_id, f[4] AS province, f[5] AS city, f[6] AS ip,
        try_cast(regexp_extract(f[7], '^[+-]?[0-9]+$') AS INTEGER) AS content_no,
        regexp_extract(f[3], '^(\d{4}/\d\d?/\d\d? ([01]?\d|2[0-3]):[0-5]?\d)(\D|$)', 1) AS written,
        CASE WHEN written >= '1900' THEN try_strptime(written, '%Y/%m/%d %H:%M') END AS visited_at,
        visited_at - to_minutes(minute(visited_at) % 5) AS slot_start,
        strftime(slot_start, '%Y/%m/%d %-H:%M') AS slot_label
    FROM (FROM access_lines UNION ALL BY NAME SELECT *, payload AS line_text FROM deliveries WHERE topic = 'access')
), visits AS (
    FROM access_fields WHERE topic IS NULL AND len(f) = 7 AND visited_at IS NOT NULL
), visit_deliveries AS (
    FROM access_fields WHERE topic IS NOT NULL AND len(f) = 7 AND visited_at IS NOT NULL
), city_versions AS (
    SELECT row_key AS user_id, cell_value AS city, written_at
    FROM user_city_cells WHERE col_family = 'info' AND qualifier = 'city'
), user_cities AS (
    FROM city_versions QUALIFY written_at = max(written_at) OVER (PARTITION BY user_id)
), action_fields AS (
    SELECT *, string_split(rtrim(payload, ','), ',') AS f, f[1] AS user_id, f[2] AS action,
        regexp_extract(f[3], '^(\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d)(\D|$)', 1) AS written,
        CASE WHEN written >= '1900' THEN try_strptime(written, '%Y-%m-%d %H:%M') END AS acted_at,
        acted_at - to_minutes(minute(acted_at) % 5) AS slot_start
    FROM deliveries WHERE topic = 'actions'
), action_deliveries AS (
    SELECT action_fields.*, coalesce(user_cities.city, 'null') AS city,
        strftime(slot_start, '%Y-%m-%d %-H:%M') || ' ' || coalesce(user_cities.city, 'null') AS slot_city
    FROM action_fields LEFT JOIN user_cities USING (user_id)
    WHERE len(f) = 3 AND acted_at IS NOT NULL
), action_messages AS (
    SELECT DISTINCT * FROM action_deliveries
), blog_events AS (
    -- Initial cells have no mutation_id, and deletes have no value.
    SELECT row_key, col_family, qualifier, cell_value, NULL::BIGINT AS mutation_id FROM blog_cells
    UNION
    SELECT row_key, col_family, qualifier, if(op = 'put', cell_value, NULL), mutation_id
    FROM blog_mutations
    WHERE row_key <> '' AND col_family IN ('artitle', 'author') AND qualifier IS NOT NULL
        AND (op = 'delete' OR op = 'put' AND cell_value IS NOT NULL)
)
