"""Readers of landed data: tracker tables, raw API pages, and the JDBC sink."""
