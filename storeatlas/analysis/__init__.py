"""Ad hoc analyses of store positions, merges and local markets."""
