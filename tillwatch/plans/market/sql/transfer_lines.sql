SELECT *, max(line_no) FILTER (WHERE date_time IS NOT NULL)
              OVER (PARTITION BY source ORDER BY line_no) AS first_line
FROM competitor_export
