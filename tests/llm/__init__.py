"""Tests for the corpus operators. All texts, pages and vectors built by these tests are synthetic."""
