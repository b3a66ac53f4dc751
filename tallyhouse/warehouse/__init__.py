"""DataFrame transformations that build the warehouse tables."""
