"""Structured Streaming jobs for the transaction feed, the account change log and CSV files in the landing folder.

Transactions can arrive months late and must not be dropped, so watermarks are opt-in. Results do not depend on arrival
order, batch sizes or restarts.
"""
