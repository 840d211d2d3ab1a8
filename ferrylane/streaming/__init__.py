"""Structured Streaming jobs that take the place of database triggers during a migration.

Each job incrementally reads the data added to its input folder since the last run, updates the
warehouse tables, and returns their current state. Run it on a schedule against the same warehouse.
"""
