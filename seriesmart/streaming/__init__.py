"""Structured Streaming jobs that keep stored tables current as landed files arrive."""
