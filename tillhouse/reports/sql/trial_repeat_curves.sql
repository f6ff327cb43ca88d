WITH purchase_days AS (
    SELECT household_key, product_id, day,
           max(in_campaign) AS in_campaign,
           max(coalesce(display <> '0', false))::INT AS on_display,
           max(coalesce(mailer <> '0', false))::INT AS in_mailer
    FROM flagged_sales
    LEFT JOIN clean_causal_data USING (product_id, store_id, week_no)
    WHERE sales_value > 0 AND day BETWEEN 1 AND 719
    GROUP BY ALL
), histories AS (
    SELECT arg_min(COLUMNS('in_campaign|on_display|in_mailer'), day), list(day ORDER BY day) AS days
    FROM purchase_days
    GROUP BY household_key, product_id
), counts AS (
    SELECT in_campaign, on_display, in_mailer,
           (coalesce(days[2], (SELECT max(day) FROM purchase_days)) - days[1])::INT AS duration,
           count(*) AS trials,
           count(days[2]) AS repeats
    FROM histories
    GROUP BY ALL
), risks AS (
    SELECT *,
           (sum(trials) OVER (
               PARTITION BY in_campaign, on_display, in_mailer ORDER BY duration DESC
           ))::BIGINT AS at_risk
    FROM counts
)
SELECT *,
       1 - product(1 - repeats / at_risk) OVER (
           PARTITION BY in_campaign, on_display, in_mailer ORDER BY duration
       ) AS repeat_share
FROM risks
