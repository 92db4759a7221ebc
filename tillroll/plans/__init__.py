"""End-to-end batch jobs and reports."""
