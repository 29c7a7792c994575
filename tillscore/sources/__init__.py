"""Readers for landed tables, transaction CSVs, fee workbooks and lists of former staff."""
