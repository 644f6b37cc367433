"""Structured Streaming versions of the refresh jobs."""
