"""Promotion report: receipt lines enriched with discounts and names, plus totals, summaries and rankings."""
