"""Batch jobs that combine operators with validation, quarantine and persisted outputs.

Each job writes to fixed paths under its output directory, and a rerun overwrites them.
"""
