"""Structured Streaming versions of the batch jobs, and monitors for the incoming feed."""
