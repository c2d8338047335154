"""Readers for stored tables, file shares of CSV exports and workbooks, and the SQL warehouse."""
