"""Tests for the tallymill library. All names, accounts and amounts are synthetic."""
