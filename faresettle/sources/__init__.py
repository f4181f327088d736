"""Table loaders and document sinks."""
