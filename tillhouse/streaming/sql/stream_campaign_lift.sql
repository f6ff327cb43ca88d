SELECT * FROM fact_campaign_lift
