"""Readers for the stored tables, CSV exports and the interaction bus."""
