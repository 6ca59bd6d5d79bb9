"""Raw table readers, and storage for partitioned tables and job metadata."""
