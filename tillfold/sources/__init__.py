"""Readers for warehouse tables, point-of-sale XML feeds and spreadsheet exports."""
