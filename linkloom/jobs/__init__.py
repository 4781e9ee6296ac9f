"""Batch jobs that read input directories, quarantine invalid records and write results to durable storage."""
