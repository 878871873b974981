"""Test suite for the library. Requires ``TEST_DATA_DIR``; see the README."""
