"""End-to-end batch jobs. Each validates its input, composes operators and stages, and writes to an output directory."""
