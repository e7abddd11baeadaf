"""Writers: typed ingest tables, published reports and the three storage layers."""
