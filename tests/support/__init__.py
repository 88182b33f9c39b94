"""Test utilities: result comparison, input builders, and a pure-Python reference implementation of the report loads."""
