"""Tests for starting and stopping streams."""
