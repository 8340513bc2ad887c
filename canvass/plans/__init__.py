"""Election business logic as DataFrame transformations. None of these functions publishes a table."""
