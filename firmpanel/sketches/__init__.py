"""Fast approximate aggregations using sketches that are built per task and merged by Spark."""
