"""Reading tables and shards, and writing corpora, splits and exports."""
