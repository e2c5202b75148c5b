"""Models trained on event data: success probabilities, player role clustering and player similarity."""
