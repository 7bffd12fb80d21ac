"""Reading the raw tables and files, writing extracts, and managing layer tables."""
