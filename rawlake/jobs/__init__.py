"""jobs of the rawlake package."""
