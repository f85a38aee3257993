"""operators of the rawlake package."""
