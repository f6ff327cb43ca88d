WITH targeted AS (
    SELECT DISTINCT campaign, household_key FROM clean_campaign_table
), events AS (
    SELECT campaign, 'targeted' AS kind FROM targeted
    UNION ALL
    SELECT campaign, 'shopped'
    FROM (SELECT DISTINCT campaign, household_key
          FROM exposed_days SEMI JOIN clean_transactions USING (household_key, day))
    UNION ALL
    SELECT campaign, 'redeemed'
    FROM targeted SEMI JOIN clean_coupon_redempt USING (campaign, household_key)
    UNION ALL
    SELECT campaign, 'redemption' FROM clean_coupon_redempt
    UNION ALL
    SELECT campaign, 'untargeted'
    FROM clean_coupon_redempt ANTI JOIN targeted USING (campaign, household_key)
)
SELECT campaign,
       count(*) FILTER (kind = 'targeted') AS targeted_households,
       count(*) FILTER (kind = 'shopped') AS shopping_households,
       count(*) FILTER (kind = 'redeemed') AS redeeming_households,
       count(*) FILTER (kind = 'redemption') AS redemptions,
       count(*) FILTER (kind = 'untargeted') AS untargeted_redemptions,
       redeeming_households / nullif(targeted_households, 0) AS redemption_rate
FROM (SELECT DISTINCT campaign FROM clean_campaign_desc)
LEFT JOIN events USING (campaign)
GROUP BY campaign
