"""Tests for corpus operators."""
