"""End-to-end jobs that read raw files or tables and write results."""
