SELECT household_key, day AS day_number, coupon_upc, campaign_id, product_id, campaign_type,
       format('{}-{}-{}-{}', household_key, day, coalesce(coupon_upc, ''), campaign_id)
           AS redemption_event_key
FROM (SELECT * RENAME (campaign AS campaign_id) FROM clean_coupon_redempt)
LEFT JOIN dim_coupon USING (coupon_upc, campaign_id)
