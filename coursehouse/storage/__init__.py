"""Table storage backends: Parquet folders on any Hadoop file system, or a relational database."""
