"""Batch jobs that load, repair and export the warehouse. Every job is safe to rerun."""
