"""Operator-specific codes and default thresholds shared across jobs."""

from datetime import date, timedelta

# Stored timestamps are wall-clock times in this time zone.
DATABASE_TIMEZONE = "America/Chicago"

# Codes for txns.txn_type and txns.status.
BUY, SELL, WITHDRAW = 0, 1, 2
COMPLETED = 1

# The operator's own wallets. Any customer may pay them, so they are not used to link accounts.
HOUSE_WALLET = "HOUSE"
OWN_WALLETS = (HOUSE_WALLET, "VAULT")
# Payments to these addresses are excluded from competitor volume.
OWN_RECIPIENTS = (HOUSE_WALLET,)

# Lower bounds of the lifetime cash bands; the last band is open-ended.
VOLUME_BANDS = tuple(range(100_000, 1_000_001, 100_000))

# Accounts opened less than this far apart suggest one person "stacking" accounts.
STACKING_GAP = timedelta(hours=1)
STACKING_MIN_ACCOUNTS = 3

# Lookback window for recent activity in a case file.
LOOKBACK_DAYS = 31

# Cash above this amount within a day must be reported.
CASH_THRESHOLD = 10_000

# The machine group whose cash goes to the partner bank, and the bank's settlement window.
BANK_GROUP_ID = 15
SETTLEMENT_DAYS = 14

# Label of the grand total row in summaries.
TOTAL_LABEL = "All"

# The coin tracked by the market dashboards, and their start date.
MARKET_COIN = "BTC"
MARKET_START = date(2021, 1, 1)
