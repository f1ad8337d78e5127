"""DataFrame-to-DataFrame operators: filters, typing, newest rows, keys, identity, geo,
similarity, as-of join, sessions and profiles."""
