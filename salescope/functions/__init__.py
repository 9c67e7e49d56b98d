"""Reusable column expressions and small distributed helpers."""
