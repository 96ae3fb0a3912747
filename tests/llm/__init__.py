"""Tests for the text operators. All texts, pages and labels defined here are synthetic."""
