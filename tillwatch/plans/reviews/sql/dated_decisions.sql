SELECT case_log.*, first_day::DATE AS month
FROM case_log
JOIN generate_series(DATE '2000-01-01', DATE '2099-12-01', INTERVAL 1 MONTH) AS months(first_day)
  ON sheet = strftime(first_day, '%B ''%y')
WHERE rejected IN ('Yes', 'No')
