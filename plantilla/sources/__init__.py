"""Readers for the squad tables, delivered CSV files and the stored squad."""
