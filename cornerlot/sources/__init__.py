"""Readers and writers for tables, CSV, transit feeds, census extracts and stored HTTP responses."""
