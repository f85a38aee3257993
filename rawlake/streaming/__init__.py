"""streaming of the rawlake package."""
