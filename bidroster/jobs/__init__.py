"""Batch jobs that read files and keep stored tables up to date."""
