"""Flight on-time reporting, ingestion, streaming and modelling on Apache Spark."""
