"""Tests for tables and topics."""
