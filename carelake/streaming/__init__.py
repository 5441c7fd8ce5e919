"""Structured Streaming jobs that incrementally update marts as files arrive in a landing directory."""
