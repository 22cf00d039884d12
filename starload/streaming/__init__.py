"""Loading extracts as they arrive, with Structured Streaming."""
