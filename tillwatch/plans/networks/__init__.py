"""Graph analysis of customers linked, directly or transitively, by wallets, identifiers and names."""
