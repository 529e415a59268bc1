"""MLlib models for spoilage prediction and storage regime clustering."""
