"""Tests for the library. TEST_DATA_DIR points to the folder that contains the sample data folders."""
