"""Repair, normalize and deduplicate values, and quarantine what cannot be repaired."""
