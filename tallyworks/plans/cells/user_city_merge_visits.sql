WITH candidates AS (
    SELECT user_id, city AS visited_city, visited_at
    FROM visits WHERE user_id <> '' AND city <> ''
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY visited_at DESC, line_no DESC) = 1
), judged AS (
    SELECT *,
        CASE
            WHEN written_at IS NULL THEN 'inserted'
            WHEN visited_at > written_at AND visited_city <> city THEN 'updated'
            ELSE 'kept'
        END AS outcome
    FROM candidates FULL JOIN user_cities USING (user_id)
)
SELECT user_id AS row_key, if(outcome = 'kept', city, visited_city) AS city,
    if(outcome = 'kept', written_at, visited_at) AS written_at, outcome
FROM judged
