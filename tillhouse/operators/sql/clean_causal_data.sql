WITH codes AS (
    SELECT product_id, store_id, week_no,
           coalesce(list(DISTINCT display) FILTER (display <> '0'), []) AS displays,
           coalesce(list(DISTINCT mailer) FILTER (mailer <> '0'), []) AS mailers
    FROM typed_placements
    GROUP BY ALL
)
SELECT * EXCLUDE (displays, mailers),
       coalesce(list_max(displays), '0') AS display,
       coalesce(list_max(mailers), '0') AS mailer,
       (len(mailers) = 0)::INT AS is_unknown_mailer_code,
       (len(displays) = 0)::INT AS is_unknown_display_code,
       (greatest(len(displays), len(mailers)) > 1)::INT AS is_ambiguous_promotion
FROM codes
