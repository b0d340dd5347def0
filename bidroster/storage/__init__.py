"""Storage for job outputs and for state that persists between runs."""
