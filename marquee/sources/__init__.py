"""Readers and writers: raw tables, delivered CSV lines, stored silver, gold and exports."""
