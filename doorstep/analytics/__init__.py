"""Customer, product, delivery and location analytics on the normalized tables."""
