"""Sources (table and text-dump readers) and sinks (CSV and table writers)."""
