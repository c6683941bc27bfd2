"""Change detection between a feed's exports, and against the last loaded state."""
