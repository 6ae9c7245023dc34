"""Sources and sinks: snapshot tables, CSV landing files and layer tables."""
