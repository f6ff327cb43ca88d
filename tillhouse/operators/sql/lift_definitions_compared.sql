SELECT household_key, category,
       raw.lift AS total_lift,
       shopping.lift_per_day AS lift_per_shopping_day,
       purchase.lift_per_day AS lift_per_purchase_day,
       (sign(total_lift) = sign(lift_per_shopping_day)
        AND sign(total_lift) = sign(lift_per_purchase_day))::INT AS signs_agree
FROM fact_campaign_lift AS purchase
JOIN household_day_lift AS shopping USING (household_key, category)
JOIN raw_lift AS raw USING (household_key, category)
