"""Structured Streaming jobs that update tables as files arrive, without dropping late data."""
