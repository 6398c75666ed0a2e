SELECT * FROM {{case_members}} JOIN txns USING (account_pk) JOIN machines USING (machine_id)
