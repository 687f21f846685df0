"""Historical analyses of price behaviour and ranking performance."""
