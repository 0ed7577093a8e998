"""Bronze to Silver: cast and clean columns, deduplicate by natural key, and quarantine invalid rows with a reason."""
