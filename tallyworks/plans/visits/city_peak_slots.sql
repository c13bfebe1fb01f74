SELECT slot_start::DATE AS visit_date, province, city,
    first(slot_start ORDER BY slot_visits DESC, slot_start) AS peak_start,
    max(slot_visits) AS peak_visits, sum(slot_visits)::BIGINT AS day_visits
FROM (SELECT province, city, slot_start, count(*) AS slot_visits FROM visits GROUP BY ALL)
GROUP BY ALL
