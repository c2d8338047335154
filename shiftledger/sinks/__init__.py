"""File writers for downstream teams: CSV with headers and XLSX workbooks."""
