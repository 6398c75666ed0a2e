SELECT *,
       TRY_CAST(regexp_extract(trim(regexp_replace(month_amount, '[$,]', '', 'g'), ' '),
                               '^-?[0-9]{1,16}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS month_number,
       TRY_CAST(regexp_extract(trim(regexp_replace(life_amount, '[$,]', '', 'g'), ' '),
                               '^-?[0-9]{1,16}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS life_number
FROM case_log
