"""Section, theme and feed volume models trained on the articles."""
