"""Structured Streaming jobs that process vehicle announcements and bid deliveries."""
