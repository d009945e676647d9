"""Batch jobs that read tables from an input directory and write their results to an output directory."""
