"""Approximate aggregations using mergeable sketches, and samples small enough for a spreadsheet."""
