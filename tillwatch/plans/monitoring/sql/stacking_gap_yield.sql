WITH sign_ups AS {{burst_members}},
nearest AS (
    SELECT one.public_id,
           min(abs(epoch_us(one.created_at) - epoch_us(other.created_at)))
               FILTER (WHERE one.account_pk <> other.account_pk) AS micros
    FROM sign_ups AS one JOIN sign_ups AS other USING (machine_id)
    GROUP BY one.public_id
),
judged AS (
    SELECT public_id, micros, bool_or(rejected = 'Yes' AND reason = 'Stacking') AS is_stacker
    FROM nearest LEFT JOIN (FROM case_log WHERE rejected IN ('Yes', 'No')) USING (public_id)
    GROUP BY public_id, micros
)
SELECT gap_minutes, count(public_id) AS n_flagged, count(is_stacker) AS n_reviewed,
       count(*) FILTER (WHERE is_stacker) AS n_stackers,
       n_stackers / nullif(n_reviewed, 0) AS hit_rate,
       n_stackers / nullif((SELECT count(*) FROM judged WHERE is_stacker), 0) AS coverage
FROM unnest([5, 15, 30, 60, 120, 360, 1440]) AS trials(gap_minutes)
LEFT JOIN judged ON micros < gap_minutes * 60000000::BIGINT
GROUP BY gap_minutes
