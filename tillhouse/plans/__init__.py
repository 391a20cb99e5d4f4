"""Jobs that process a run date's data through the bronze, silver and warehouse layers."""
