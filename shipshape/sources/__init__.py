"""Reading the tables, parsing delivered CSV lines, and writing results."""
