"""Readers for the landed tables and the committed table store."""
