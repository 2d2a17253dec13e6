"""Models trained on the recordings."""
