"""DataFrame transformations that neither read the system clock nor publish tables."""
