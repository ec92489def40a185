"""Tests for packflow."""
