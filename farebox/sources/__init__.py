"""Sources: the month manifest, staging from a file store, trip files and CSV."""
