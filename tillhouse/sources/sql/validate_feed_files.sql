WITH headers(feed, header) AS (
    VALUES
        ('campaign_desc', 'description,campaign,start_day,end_day'),
        ('campaign_table', 'description,household_key,campaign'),
        ('causal_data', 'product_id,store_id,week_no,display,mailer'),
        ('coupon', 'coupon_upc,product_id,campaign'),
        ('coupon_redempt', 'household_key,day,coupon_upc,campaign'),
        ('hh_demographic', 'age_group,marital_status_group,income_level,homeownership_status,'
            || 'household_composition,household_size,kid_category,household_key'),
        ('product', 'product_id,manufacturer,department,brand,commodity_desc,sub_commodity_desc,'
            || 'curr_size_of_product'),
        ('transaction_data', 'household_key,basket_id,day,product_id,quantity,sales_value,store_id,'
            || 'retail_disc,trans_time,week_no,coupon_disc,coupon_match_disc')
), lines AS (
    SELECT *,
           upper(regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g')) = upper(header) AS is_header,
           len(string_split(line_text, ',')) IS DISTINCT FROM len(string_split(header, ','))
               AND line_no <> 1 AS is_bad
    FROM feed_lines
    LEFT JOIN headers USING (feed)
)
SELECT feed, file_name,
       count(*) AS line_count,
       count(*) FILTER (ends_with(line_text, chr(13))) AS crlf_lines,
       count(*) FILTER (line_no = 1 AND starts_with(line_text, chr(65279)))::INT AS has_bom,
       count(*) FILTER (line_no = 1 AND is_header)::INT AS has_header,
       count(*) FILTER (is_bad) AS bad_lines,
       min(line_no) FILTER (is_bad) AS first_bad_line
FROM lines
GROUP BY ALL
