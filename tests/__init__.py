"""Tests for the wickwork package."""
