"""Structured Streaming jobs. Each job resumes from a checkpoint stored in its output directory."""
