"""Streaming jobs with idempotent per-batch outputs and versioned state."""
