"""Storage for the sync's tables and run checkpoints."""
