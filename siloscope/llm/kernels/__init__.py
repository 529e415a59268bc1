"""What a task does with its share of the data, in numpy. The modules one level up partition and shuffle it."""
