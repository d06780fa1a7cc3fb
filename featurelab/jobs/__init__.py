"""File-based batch jobs. Each validates its arguments first, accounts for every input line and is safe to rerun."""
