"""Structured Streaming loads: latest delivery per file, running totals, workbook folders."""
