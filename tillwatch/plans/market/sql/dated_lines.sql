WITH filled AS (
    SELECT *,
           last_value(date_time IGNORE NULLS) OVER (PARTITION BY source ORDER BY line_no) AS stamp
    FROM competitor_export
)
SELECT source, sent_to, amount,
       try_strptime(regexp_extract(replace(left(stamp, 13), ',', ''),
                                   '^([A-Za-z]{3} [0-9]{1,2} [0-9]{4})\s*$', 1),
                    '%b %d %Y')::DATE AS day
FROM filled
WHERE sent_to IS DISTINCT FROM 'HOUSE' AND day IS NOT NULL
