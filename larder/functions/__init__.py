"""Column expressions shared by all jobs: JSON decoding, exact money and calendar helpers."""
