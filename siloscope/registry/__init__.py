"""Public views of the six registry tables and batch processing of their management requests."""
