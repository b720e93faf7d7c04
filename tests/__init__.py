"""Library tests. Tests that use the sample tables locate them through TEST_DATA_DIR."""
