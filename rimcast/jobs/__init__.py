"""Batch jobs that read input tables and write their results to an output directory."""
