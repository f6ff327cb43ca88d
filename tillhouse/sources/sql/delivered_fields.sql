SELECT feed, file_name, line_no,
       [nullif(field, '') FOR field IN string_split(regexp_replace(line_text, '\r$', ''), ',')] AS f
FROM feed_lines
WHERE line_no <> 1
