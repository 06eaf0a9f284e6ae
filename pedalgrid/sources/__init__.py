"""Readers and writers: landed tables, monthly counter files, weather files."""
