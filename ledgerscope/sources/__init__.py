"""Readers and parsers of landed source files: listing pages, catalog
answers, file manifests, workbook rows and official totals."""
