"""Structured Streaming jobs that clean and aggregate transactions as their files arrive."""
