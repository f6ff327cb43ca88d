SELECT coupon_upc, product_id, campaign AS campaign_id, campaign_type
FROM clean_coupon
LEFT JOIN dim_campaign ON campaign = dim_campaign.campaign_id
