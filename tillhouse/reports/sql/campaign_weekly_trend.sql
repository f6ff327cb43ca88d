WITH periods AS (
    SELECT campaign, min(start_day)::INT AS first_day, max(end_day)::INT AS last_day
    FROM clean_campaign_desc
    WHERE start_day <= end_day
    GROUP BY campaign
), phases AS (
    SELECT campaign,
           unnest(['before', 'during', 'after']) AS phase,
           unnest([first_day - 28, first_day, last_day + 1]) AS phase_start,
           unnest([first_day - 1, last_day, last_day + 28]) AS phase_end
    FROM periods
), weeks AS (
    SELECT campaign, phase, week_start,
           ((week_start - phase_start) // 7 + 1)::INT AS week,
           least(week_start + 6, phase_end) AS week_end
    FROM (SELECT *, unnest(generate_series(phase_start, phase_end, 7)) AS week_start FROM phases)
), observed_weeks AS (
    SELECT weeks.*, count(DISTINCT day) AS days
    FROM weeks
    JOIN clean_transactions ON day BETWEEN week_start AND week_end
    GROUP BY ALL
), household_weeks AS (
    SELECT campaign, phase, week, days,
           EXISTS (FROM clean_campaign_table AS target
                   WHERE target.campaign = weeks.campaign
                     AND target.household_key = shopper.household_key) AS targeted,
           (SELECT coalesce(sum(sales_value), 0) FROM clean_transactions AS line
            WHERE line.household_key = shopper.household_key
              AND day BETWEEN week_start AND week_end)::DOUBLE / days AS rate,
           shopper.household_key IS NOT NULL AS is_shopper
    FROM observed_weeks AS weeks
    LEFT JOIN (SELECT DISTINCT household_key FROM clean_transactions) AS shopper ON true
)
SELECT campaign, phase, week, days,
       avg(rate) FILTER (targeted) AS targeted_spend_per_day,
       avg(rate) FILTER (is_shopper AND NOT targeted) AS control_spend_per_day
FROM household_weeks
GROUP BY ALL
