"""The catalogue's business logic as DataFrame transformations. These functions do not write tables."""
