"""Jobs fed by Structured Streaming, with progress kept in the shared folder."""
