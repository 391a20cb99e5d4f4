"""Dimensions, facts and reports on sales and stock."""
