"""Reading extracts, matching their headers, and publishing job outputs."""
