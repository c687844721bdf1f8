"""MLlib models trained on manual review labels and validated stores."""
