SELECT kind, identifier, public_id, count(*) OVER (PARTITION BY kind, identifier) AS n_accounts
FROM {{account_identifiers}}
QUALIFY n_accounts >= 2
