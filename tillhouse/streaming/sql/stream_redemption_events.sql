SELECT *,
       (SELECT count(DISTINCT product_id)
        FROM clean_coupon AS offer
        WHERE offer.coupon_upc = used.coupon_upc AND offer.campaign = used.campaign)
           AS eligible_products,
       EXISTS (FROM clean_campaign_table AS target
               WHERE target.household_key = used.household_key AND target.campaign = used.campaign
       )::INT AS was_targeted,
       EXISTS (FROM clean_campaign_desc AS run
               WHERE run.campaign = used.campaign AND used.day BETWEEN start_day AND end_day
       )::INT AS in_window
FROM clean_coupon_redempt AS used
