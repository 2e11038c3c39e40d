"""Readers for typed history tables, CSV extracts, raw delivery lines and silver tables."""
