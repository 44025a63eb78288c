"""Jobs of the site-selection chain, each a function of (spark, source_dir)."""
