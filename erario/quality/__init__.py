"""Data quality profiling of all-string tables on eight criteria, in a fixed number of passes."""
