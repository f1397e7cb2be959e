"""Table I/O: source folders, storage layers and the scratch workspace."""
