"""Reusable table operators: cleaning, list handling, merges and checks."""
