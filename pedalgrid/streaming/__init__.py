"""Incremental upkeep of the daily and gold tables from monthly files."""
