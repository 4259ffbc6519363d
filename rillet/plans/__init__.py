"""Named jobs over a folder of topic tables; each takes (spark, data_dir)."""
