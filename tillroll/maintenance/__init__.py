"""Jobs that build and refresh persisted tables."""
