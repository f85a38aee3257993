"""functions of the rawlake package."""
