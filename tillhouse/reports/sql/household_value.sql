WITH shoppers AS (
    SELECT household_key, max(day)::INT AS last_day,
           count(DISTINCT day) AS shopping_days,
           count(DISTINCT basket_id) AS basket_count,
           sum(sales_value)::DECIMAL(20, 2) AS spend
    FROM clean_transactions
    GROUP BY ALL
)
SELECT household_key, max(last_day) OVER () - last_day AS recency_days,
       shopping_days, basket_count, spend,
       (1 + 10 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_decile,
       (SELECT count(DISTINCT campaign) FROM clean_campaign_table
        WHERE household_key = shoppers.household_key) AS campaign_count,
       (SELECT count(*) FROM clean_coupon_redempt
        WHERE household_key = shoppers.household_key) AS redemptions
FROM shoppers
