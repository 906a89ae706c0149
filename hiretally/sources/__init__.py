"""Table sources and sinks: Spark data sources, file systems and databases."""
