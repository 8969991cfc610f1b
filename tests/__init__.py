"""Test suite. All generated customers, addresses and file lines are synthetic."""
