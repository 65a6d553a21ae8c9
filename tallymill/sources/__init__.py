"""Readers and writers for typed tables, CSV exports, report outputs and tables that support upserts."""
