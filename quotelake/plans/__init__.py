"""End-to-end runs: the daily bar run, backfills and the live quote chain."""
