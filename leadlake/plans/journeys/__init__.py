"""Customer journeys from submission to booked call, and source attribution."""
