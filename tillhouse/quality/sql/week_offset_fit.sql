SELECT week_offset::INT AS week_offset,
       count(*) AS dated_lines,
       count(*) FILTER (day + week_offset - 7 * week_no::INT BETWEEN -6 AND 0) AS matching_lines,
       matching_lines / dated_lines AS match_rate
FROM (SELECT day, week_no, unnest(range(7)) AS week_offset FROM clean_transactions)
WHERE day IS NOT NULL AND week_no IS NOT NULL
GROUP BY week_offset
