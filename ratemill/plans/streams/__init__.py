"""Replay of stored logs through the streaming jobs."""
