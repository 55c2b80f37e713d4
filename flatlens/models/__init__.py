"""Feature preparation, price models and market segments."""
