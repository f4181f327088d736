"""Multi-step plans: documents, the daily run with its store, and date-range replay."""
