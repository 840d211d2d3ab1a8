"""Phased migration of a legacy shop to the target data model.

extract -> validate -> transform -> reconcile -> load -> verify, with quality gates after validate,
reconcile and verify. `ferrylane.migration.runner.Migration` runs and records the phases.
"""
