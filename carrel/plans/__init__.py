"""The queries, one module per subject."""
