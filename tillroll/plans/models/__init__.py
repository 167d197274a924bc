"""Models trained on purchase data. All results are deterministic across reruns."""
