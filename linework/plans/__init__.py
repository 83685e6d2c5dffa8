"""Complete jobs from raw tables to written results."""
