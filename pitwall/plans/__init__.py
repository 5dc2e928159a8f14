"""Datasets of the warehouse, composed from the operators and expressions."""
