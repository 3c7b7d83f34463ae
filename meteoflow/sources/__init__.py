"""Readers and writers: landed tables, the message topic, the observation table, the CSV export."""
