"""End-to-end batch jobs: full refreshes, export merges and incremental corrections."""
