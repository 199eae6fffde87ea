"""End-to-end jobs. Each reads its sources, composes operators and writes the result."""
