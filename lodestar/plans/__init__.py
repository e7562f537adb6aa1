"""Jobs bound to the input tables: each public function takes (spark, base_dir)."""
