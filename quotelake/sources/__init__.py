"""Readers for stored tables, the raw bar zone and message topics."""
