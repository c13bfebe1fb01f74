SELECT f[2] || ' ' || f[1] AS name, age, rank() OVER (ORDER BY f[2] || ' ' || f[1]) AS name_rank
FROM people_fields
WHERE age IS NOT NULL
