"""Storage layer: scratch space, persisted tables, the model registry and the run log."""
