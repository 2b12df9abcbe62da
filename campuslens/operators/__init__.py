"""Reusable DataFrame operators: staging, validation, resolution, loading, profiling."""
