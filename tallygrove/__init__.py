"""Contract overrun reports and campaign response models on Apache Spark."""
