"""Batch jobs that read input paths and write tables, reports and models."""
