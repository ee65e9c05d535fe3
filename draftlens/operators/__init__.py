"""DataFrame transformations. They never modify stored tables or read the system clock."""
