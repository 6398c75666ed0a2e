"""Tests for the text operators. All texts built by these tests are synthetic."""
