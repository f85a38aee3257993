"""sources of the rawlake package."""
