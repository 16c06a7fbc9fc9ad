"""Structured Streaming jobs that keep scores, histories and metrics up to date as files arrive."""
