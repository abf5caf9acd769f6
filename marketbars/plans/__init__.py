"""End-to-end batch jobs: read landed tables, transform, write, report."""
