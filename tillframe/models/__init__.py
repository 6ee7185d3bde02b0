"""Models trained on the sales and order tables. Each uses all eligible rows, without sampling."""
