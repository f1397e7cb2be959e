"""Official municipal categories: annex parsing and category lookup by unit."""
