"""Batch jobs that read sources, run operators and write to a warehouse. All are safe to rerun."""
