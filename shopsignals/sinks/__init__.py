"""Output sinks: plain tables, keyed tables and the console."""
