"""Initial full load of the legacy shop, run end to end or one phase at a time."""
