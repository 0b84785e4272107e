"""Reusable DataFrame operators; column names are arguments."""
