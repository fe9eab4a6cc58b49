"""End-to-end batch jobs. Each chains operators and writes tables and reports to one directory."""
