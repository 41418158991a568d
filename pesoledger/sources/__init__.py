"""Read source extracts, and store, register and export results."""
