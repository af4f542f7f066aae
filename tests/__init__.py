"""Test suite for feedloom."""
