WITH promoted AS (
    SELECT product_id, store_id, week_no::INT AS week
    FROM clean_causal_data
    WHERE display <> '0' OR mailer <> '0'
), edges AS (
    SELECT *,
           week - 1 IS DISTINCT FROM lag(week) OVER in_order AS opens,
           week + 1 IS DISTINCT FROM lead(week) OVER in_order AS closes
    FROM promoted
    WINDOW in_order AS (PARTITION BY product_id, store_id ORDER BY week)
), categories AS (
    SELECT product_id, min(commodity_desc) AS category
    FROM clean_product
    WHERE is_unknown_product = 0
    GROUP BY ALL
), runs AS (
    SELECT product_id, store_id, opening.week AS first_week, min(closing.week) AS last_week
    FROM edges AS opening
    JOIN edges AS closing USING (product_id, store_id)
    WHERE opening.opens AND closing.closes AND closing.week >= opening.week
    GROUP BY ALL
), run_weeks AS (
    SELECT *,
           unnest(range(2 * first_week - last_week - 1, 2 * last_week - first_week + 2)) AS week_no
    FROM runs
    LEFT JOIN categories USING (product_id)
), shelf_weeks AS (
    SELECT product_id, store_id, week_no, sum(sales_value) AS own
    FROM clean_transactions
    GROUP BY ALL
), aisle_weeks AS (
    SELECT category, store_id, week_no, sum(own) AS aisle
    FROM shelf_weeks
    JOIN categories USING (product_id)
    GROUP BY ALL
), phases AS (
    SELECT product_id, store_id, first_week, last_week, category,
           (week_no > last_week)::INT - (week_no < first_week)::INT AS phase,
           if(count(observed) = count(*), coalesce(sum(own), 0), NULL) AS spend,
           if(count(category) > 0, coalesce(sum(aisle), 0), NULL) AS aisle_spend
    FROM run_weeks
    LEFT JOIN shelf_weeks USING (product_id, store_id, week_no)
    LEFT JOIN aisle_weeks USING (category, store_id, week_no)
    LEFT JOIN (SELECT DISTINCT week_no, true AS observed FROM shelf_weeks) USING (week_no)
    GROUP BY ALL
), spends AS (
    SELECT product_id, store_id, first_week::SMALLINT AS first_week,
           last_week::SMALLINT AS last_week, category,
           (max(spend) FILTER (phase = -1))::DECIMAL(20, 2) AS spend_before,
           (max(spend) FILTER (phase = 0))::DECIMAL(20, 2) AS spend_during,
           (max(spend) FILTER (phase = 1))::DECIMAL(20, 2) AS spend_after,
           (max(aisle_spend - spend) FILTER (phase = -1))::DECIMAL(20, 2) AS rival_before,
           (max(aisle_spend - spend) FILTER (phase = 0))::DECIMAL(20, 2) AS rival_during
    FROM phases
    GROUP BY ALL
)
SELECT *,
       (spend_during + spend_after - 2 * spend_before + rival_during - rival_before)::DECIMAL(20, 2)
           AS net_lift
FROM spends
