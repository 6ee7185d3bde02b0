"""Generic relational operators. They take column names as arguments and don't depend on any table's schema."""
