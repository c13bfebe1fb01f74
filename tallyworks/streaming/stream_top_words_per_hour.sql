WITH counts AS (
    SELECT date_trunc('hour', received_at) AS hour_start, word, count(*) AS occurrences
    FROM (SELECT received_at, unnest(string_split(line_text, if(file_name IS NULL, ',', ' '))) AS word FROM word_lines)
    WHERE word <> ''
    GROUP BY ALL
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY occurrences DESC, word)::INTEGER AS place,
    word, occurrences
FROM counts
QUALIFY place <= 10
