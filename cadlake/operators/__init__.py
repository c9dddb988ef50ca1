"""DataFrame -> DataFrame operators of the Silver, geography, Gold,
diagnostics and quality layers."""
