"""Input tables: declared schemas and scans."""
