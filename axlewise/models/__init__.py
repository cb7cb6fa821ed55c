"""Models trained on stored readings."""
