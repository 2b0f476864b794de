"""Writers for stored tables, topics, the catalog and the dashboard."""
