SELECT *, coalesce(sum(visits) OVER hour_before, 0)::BIGINT AS previous_hour
FROM (SELECT province, city, slot_start, count(*) AS visits FROM visits GROUP BY ALL)
WINDOW hour_before AS (
    PARTITION BY province, city ORDER BY slot_start
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING
)
QUALIFY visits >= 5 AND visits > previous_hour
