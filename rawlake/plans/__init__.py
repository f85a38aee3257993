"""plans of the rawlake package."""
