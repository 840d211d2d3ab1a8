"""Ingest incoming files and lists into warehouse tables."""
