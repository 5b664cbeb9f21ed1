"""Test suite. All names, addresses, phone numbers and malformed texts are synthetic."""
