"""Retail baskets: revenue, discounts, membership, product hierarchy and baskets."""
