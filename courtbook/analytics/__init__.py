"""Analytics derived from the warehouse that the source site does not publish."""
