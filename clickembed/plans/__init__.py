"""End-to-end batch jobs that take dates and paths and write their outputs to storage."""
