WITH periods AS (
    SELECT campaign, min(start_day)::INT AS first_day, max(end_day)::INT AS last_day,
           last_day - first_day + 1 AS window_days
    FROM clean_campaign_desc
    WHERE start_day <= end_day
    GROUP BY campaign
), lines AS (
    SELECT campaign, window_days, sales.household_key,
           EXISTS (FROM clean_campaign_table AS target
                   WHERE target.campaign = periods.campaign
                     AND target.household_key = sales.household_key) AS targeted,
           if(day BETWEEN first_day - window_days AND first_day - 1, sales_value, 0) AS earlier,
           if(day BETWEEN first_day AND last_day, sales_value, 0) AS during
    FROM periods
    LEFT JOIN clean_transactions AS sales ON true
), sides AS (
    SELECT campaign, window_days,
           count(DISTINCT household_key) FILTER (targeted) AS targeted_households,
           count(DISTINCT household_key) FILTER (NOT targeted) AS control_households,
           sum(if(targeted, earlier, 0))::DECIMAL(20, 2) AS targeted_before,
           sum(if(targeted, during, 0))::DECIMAL(20, 2) AS targeted_during,
           sum(if(targeted, 0, earlier))::DECIMAL(20, 2) AS control_before,
           sum(if(targeted, 0, during))::DECIMAL(20, 2) AS control_during
    FROM lines
    GROUP BY ALL
)
SELECT *,
       ((targeted_during - targeted_before) / nullif(targeted_households, 0)
        - (control_during - control_before) / nullif(control_households, 0))::DOUBLE / window_days
           AS effect
FROM sides
