"""Table builders: silver tables, the gold star schema and the KPIs."""
