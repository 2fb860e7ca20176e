"""Continuous maintenance of Silver and derived tables from landing streams."""
