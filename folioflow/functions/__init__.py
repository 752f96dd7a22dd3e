"""Column functions: identifier extraction, the author byte cap and title fingerprints."""
