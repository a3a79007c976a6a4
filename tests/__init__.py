"""Tests for the airside library."""
