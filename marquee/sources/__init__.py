"""Readers: raw tables, CSV exports, landed files, API responses, HTTP fetches and JDBC."""
