"""Readers for job log sources: raw dumps, monthly CSV exports and published releases."""
