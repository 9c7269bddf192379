"""Tests for the predefined queries."""
