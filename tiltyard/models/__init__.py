"""Rating, prediction and clustering models trained on matches and decks."""
