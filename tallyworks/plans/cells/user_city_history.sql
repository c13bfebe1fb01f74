SELECT user_id, written_at AS valid_from,
    lead(written_at) OVER (PARTITION BY user_id ORDER BY written_at) AS valid_to, city
FROM (FROM city_versions QUALIFY city IS DISTINCT FROM lag(city) OVER (PARTITION BY user_id ORDER BY written_at))
