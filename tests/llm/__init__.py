"""Tests for the corpus operators. All texts, pages and conversations are synthetic."""
