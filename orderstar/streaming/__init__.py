"""Structured Streaming jobs that keep warehouse tables current from the live feed."""
