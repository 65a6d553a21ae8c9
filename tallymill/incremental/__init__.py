"""Incremental table updates from the transaction feed and the account change log."""
