"""End-to-end jobs: table-level entry points and the write flows."""
