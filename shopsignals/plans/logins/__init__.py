"""Login abuse detection: brute-force attacks, password spraying and the accounts involved."""
