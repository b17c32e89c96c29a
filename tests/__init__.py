"""Tests of the emporium package."""
