"""Reading delivered feeds and storing layer tables as Parquet."""
