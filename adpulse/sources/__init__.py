"""Table access, landed-file parsing, physical layouts and exports."""
