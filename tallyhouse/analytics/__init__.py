"""Analytical reports on the source feeds and the warehouse built from them."""
