"""DataFrame operators. They take column names as arguments and assume no particular schema."""
