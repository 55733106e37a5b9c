"""Structured Streaming jobs that keep a store up to date and resume from a checkpoint directory."""
