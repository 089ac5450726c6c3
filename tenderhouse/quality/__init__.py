"""Raw record validation, silver data profiling and star schema key checks."""
