SELECT layer,
       count(*) AS checks_run,
       count(*) FILTER (status = 'FAIL') AS checks_failed,
       count(*) FILTER (status = 'NOTE') AS checks_noted,
       if(checks_failed = 0, 'PASS', 'FAIL') AS verdict
FROM (SELECT 'silver' AS layer, status FROM silver_quality_report
      UNION ALL
      SELECT 'gold', status FROM gold_quality_report)
GROUP BY layer
