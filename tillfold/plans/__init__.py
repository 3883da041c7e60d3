"""Promotion planning: the planning journal's data profile, calendar and promotion schedule."""
