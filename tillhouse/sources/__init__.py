"""Readers for the shop database, the stock service and the raw data landed from them."""
