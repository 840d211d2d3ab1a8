"""Restructure stored data: columns, tables, keys and storage layout."""
