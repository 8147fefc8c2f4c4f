"""Tests for the spendlens library."""
