SELECT household_key, campaign, start_day, end_day, end_day::INT - start_day AS span_days
FROM clean_campaign_table
JOIN clean_campaign_desc USING (campaign)
