"""Reusable DataFrame operators; every one returns a lazy DataFrame or Column."""
