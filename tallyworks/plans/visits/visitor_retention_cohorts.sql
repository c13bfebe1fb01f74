WITH cohorts AS (
    SELECT user_id, min(visited_at)::DATE AS cohort_date, count(*) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM visits WHERE user_id <> '' GROUP BY user_id
)
SELECT cohort_date, (visited_at::DATE - cohort_date)::INTEGER AS days_after, count(DISTINCT user_id) AS users,
    users / cohort_size AS retention
FROM visits JOIN cohorts USING (user_id)
GROUP BY cohort_date, days_after, cohort_size
