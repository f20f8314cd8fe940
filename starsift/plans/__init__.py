"""Jobs: each public function takes (spark, base folder, parameters) and returns a DataFrame."""
