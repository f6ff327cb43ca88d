SELECT count(*) AS line_count,
       count(DISTINCT household_key) AS household_count,
       max(day)::INT - min(day) AS day_span,
       count(*) - count(commodity_desc) AS uncategorised_lines
FROM enrich_transactions
