"""Structured Streaming jobs that keep claim tables current as files arrive."""
