"""Incremental versions of the cohort jobs over arriving extract files."""
