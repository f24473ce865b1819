"""Structured Streaming jobs. Each processes the available input, stops, and resumes from its checkpoint on restart."""
