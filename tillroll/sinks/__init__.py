"""Output sinks: versioned tables and multi-dataset reports on any Hadoop file system."""
