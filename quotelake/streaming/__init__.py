"""Structured Streaming jobs: landing the topics, stateful tick steps, live tables."""
