"""Jobs that write output: loads, incremental updates, reports, batch runs and exports."""
