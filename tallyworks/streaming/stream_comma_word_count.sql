SELECT word, count(*) AS occurrences
FROM (
    SELECT unnest(string_split(rtrim(line_text, ','), ',')) AS word
    FROM word_lines WHERE file_name IS NULL AND NOT regexp_full_match(line_text, ',+')
)
GROUP BY word
