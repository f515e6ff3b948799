"""DataFrame -> DataFrame operators: staging, rollups, marts, reports, checks."""
