"""Data quality reports for rows, columns and id sequences."""
