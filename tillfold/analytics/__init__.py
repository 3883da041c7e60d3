"""Promotion, market basket, loyalty, product and shop analytics that complement the main report."""
