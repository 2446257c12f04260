"""Sources and sinks: CSV batches, the partitioned store, SQL views."""
