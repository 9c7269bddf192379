"""Tests for the retail business rules and reports."""
