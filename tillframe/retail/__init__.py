"""Retail order analyses: returns, customers, products, prices and baskets."""
