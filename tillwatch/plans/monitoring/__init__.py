"""Transaction monitoring: monthly screens, the watchlist and detection of evasion patterns."""
