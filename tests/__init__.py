"""Test suite. All rows, files and messages that the tests build, including malformed ones, are synthetic."""
