"""Short coffee and retail queries. Each demonstrates one building block and can be a template for a new report."""
