"""Library tests. The TEST_DATA_DIR environment variable points to the folder containing the sample tables."""
