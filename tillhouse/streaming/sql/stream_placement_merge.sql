SELECT *
FROM clean_causal_data
JOIN (SELECT product_id, store_id, week_no, count(*) AS source_rows
      FROM typed_placements GROUP BY ALL)
    USING (product_id, store_id, week_no)
