SELECT case_id, shown.position, line.machine_no AS terminal, shown.date_text,
       line.txn_type, line.cash_label, line.wallet, line.public_id, shown.shown_coin,
       shown.total_bought, shown.total_withdrawn, shown.grand_total, shown.recent_cash,
       shown.n_wallets
FROM {{case_ledger_print_layout}} AS shown JOIN {{case_ledger}} AS line USING (case_id, txn_id)
