"""Tallyhouse: builds and incrementally updates a dimensional warehouse from brokerage extracts."""

__version__ = "0.1.0"
