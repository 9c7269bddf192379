"""Tests for the statistical models."""
