"""Tests for jobs, including restarts and crash recovery."""
