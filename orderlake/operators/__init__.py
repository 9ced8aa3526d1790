"""DataFrame -> DataFrame transforms used by batch and streaming jobs."""
