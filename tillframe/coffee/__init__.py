"""Coffee sales analyses: actuals and budgets by area, state, market and product."""
