"""Batch jobs that read their input paths, write to an output folder and return a report."""
