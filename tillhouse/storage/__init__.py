"""Storage for pipeline output: the data lake, the warehouse and the shared scratch folder."""
