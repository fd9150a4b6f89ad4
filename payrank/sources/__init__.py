"""Readers for the landed tables."""
