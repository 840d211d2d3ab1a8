"""Detect changes in the legacy shop since the initial extract and apply them to the target."""
