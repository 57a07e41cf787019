"""Readers for the landed tables and raw feed payloads."""
