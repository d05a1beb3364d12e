"""Structured Streaming jobs that load movie deliveries as they land."""
