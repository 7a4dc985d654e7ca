"""Readers for stored tables, saved JSON and the remote database."""
