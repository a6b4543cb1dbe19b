"""Generic DataFrame transformations that are independent of the catalogue schema."""
