"""The bank's business logic, implemented as DataFrame transformations."""
