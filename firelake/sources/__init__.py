"""Readers and writers: delivered files, staging copies, JDBC and published runs."""
