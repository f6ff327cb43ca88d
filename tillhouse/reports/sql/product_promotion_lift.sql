WITH kinds AS (
    SELECT product_id,
           coalesce(display <> '0' OR mailer <> '0', false) AS is_promoted,
           count(DISTINCT (store_id, week_no)) AS store_weeks,
           sum(sales_value)::DECIMAL(20, 2) AS spend,
           (spend * 1000000)::BIGINT // store_weeks AS micros
    FROM clean_transactions
    LEFT JOIN clean_causal_data USING (product_id, store_id, week_no)
    WHERE week_no IS NOT NULL
    GROUP BY product_id, is_promoted
    HAVING store_weeks >= 5
)
SELECT product_id,
       plain.store_weeks AS baseline_store_weeks, plain.spend AS baseline_spend,
       promoted.store_weeks AS promoted_store_weeks, promoted.spend AS promoted_spend,
       ((promoted.micros - plain.micros) * 0.000001)::DECIMAL(38, 6) AS lift_per_store_week
FROM kinds AS plain
JOIN kinds AS promoted USING (product_id)
WHERE promoted.is_promoted AND NOT plain.is_promoted
