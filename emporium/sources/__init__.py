"""Reading landing exports and layer tables, and writing layers and sinks."""
