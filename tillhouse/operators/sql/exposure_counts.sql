SELECT in_campaign, count(*) AS line_count FROM flagged_sales GROUP BY ALL
