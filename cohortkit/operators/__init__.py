"""Generic DataFrame operators used by the cohort plans."""
