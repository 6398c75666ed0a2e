SELECT collection_id, machine_no, collected_at, label, total,
       regexp_replace(
           summary,
           '(, dispenser_reject = \{\}, recycler_missing = \{\}, recycler_unknown = \{\})+$',
           '') AS record
FROM collections JOIN machines USING (machine_id) JOIN machine_groups USING (machine_id)
WHERE group_id = 15 AND total > 0
