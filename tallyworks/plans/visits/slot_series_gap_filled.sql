WITH slots AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 5 MINUTE)) AS slot_start
    FROM (SELECT DISTINCT visited_at::DATE::TIMESTAMP AS day FROM visits)
), counts AS (
    SELECT slot_start, count(line_no) AS visits FROM slots LEFT JOIN visits USING (slot_start) GROUP BY slot_start
)
SELECT slot_start, visits,
    sum(visits) OVER (PARTITION BY slot_start::DATE ORDER BY slot_start)::BIGINT AS day_total,
    sum(visits) OVER (ORDER BY slot_start RANGE INTERVAL 55 MINUTE PRECEDING)::BIGINT AS last_hour
FROM counts
