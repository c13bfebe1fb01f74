-- Each event is a list of its one value. Starting from no versions, a put appends and a delete pops.
SELECT row_key, col_family, qualifier, stack[-1] AS cell_value, len(stack) AS versions
FROM (
    SELECT row_key, col_family, qualifier,
        list_reduce(
            list([cell_value] ORDER BY mutation_id NULLS FIRST),
            lambda kept, event: if(event[1] IS NULL, array_pop_back(kept), kept || event),
            []::VARCHAR[]
        ) AS stack
    FROM blog_events
    GROUP BY row_key, col_family, qualifier
)
WHERE len(stack) > 0
