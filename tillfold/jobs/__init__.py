"""Batch job entry points. Each takes input tables and an output directory and is safe to rerun."""
