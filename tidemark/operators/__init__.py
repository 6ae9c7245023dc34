"""DataFrame operators: change capture, history, quality checks, profiles and reference data."""
