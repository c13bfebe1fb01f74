SELECT CASE WHEN province IS NULL THEN 'all' WHEN city IS NULL THEN 'province' ELSE 'city' END AS level,
    province, city, count(*) AS visits,
    count(DISTINCT nullif(user_id, '')) AS users, count(DISTINCT nullif(open_id, '')) AS devices
FROM visits
GROUP BY ROLLUP (province, city)
HAVING count(*) > 0
