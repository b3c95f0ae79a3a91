"""Structured Streaming jobs: the live pickup rollup and the file-landing loader."""
