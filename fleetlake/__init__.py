"""fleetlake: Spark jobs that turn bus-fleet feeds into clean tables, a star schema, KPIs and checks."""
