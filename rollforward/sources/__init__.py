"""Data sources and sinks: raw files, warehouse tables, databases and topics."""
