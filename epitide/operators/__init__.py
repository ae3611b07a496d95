"""DataFrame-to-DataFrame operators. Each handles all countries at once."""
