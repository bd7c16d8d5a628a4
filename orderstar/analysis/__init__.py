"""In-depth analyses of locations, prices, restaurants and dishes."""
