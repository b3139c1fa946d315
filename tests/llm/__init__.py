"""Tests for the text operators. All texts, turns and labels built here are synthetic."""
