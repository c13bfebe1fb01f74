WITH parts AS (
    SELECT visited_at,
        regexp_extract(f[3], '^(\d{4})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?)(?:\D|$)', ['y', 'mo', 'd', 'h', 'mi']) AS p
    FROM access_fields WHERE topic IS NULL
), rolled AS (
    SELECT visited_at,
        make_timestamp(p.y::INTEGER, 1, 1, 0, 0, 0) + to_months(p.mo::INTEGER - 1) + to_days(p.d::INTEGER - 1)
            + to_hours(p.h::INTEGER) + to_minutes(p.mi::INTEGER // 5 * 5) AS slot_start
    FROM parts WHERE p.y >= '1900'
)
SELECT strftime(slot_start, '%Y/%m/%d %-H:%M') AS slot_label, count(*) AS records,
    count(*) FILTER (visited_at IS NULL) AS rolled_over
FROM rolled
WHERE year(slot_start) <= 9999
GROUP BY slot_start
