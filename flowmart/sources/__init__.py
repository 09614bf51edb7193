"""Readers for delivered files (CSV trees, exports, workbooks, archives) and table storage."""
