SELECT row_number() OVER (ORDER BY machine_no DESC, created_at DESC, public_id) AS position,
       machine_no, public_id, created_at,
       coalesce((lag(micros) OVER machine - micros) // 3600000000, 720) AS hours_to_newer,
       coalesce((micros - lead(micros) OVER machine) // 3600000000, 720) AS hours_to_older
FROM (
    SELECT DISTINCT machine_no, public_id, created_at, epoch_us(created_at) AS micros
    FROM txns JOIN accounts USING (account_pk) JOIN machines USING (machine_id)
    WHERE enhanced IS NULL AND created_at IS NOT NULL
)
WINDOW machine AS (PARTITION BY machine_no ORDER BY created_at DESC, public_id)
