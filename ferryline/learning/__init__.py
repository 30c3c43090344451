"""Models trained on the sync history."""
