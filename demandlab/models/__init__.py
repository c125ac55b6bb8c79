"""What is learned from data: the feature transform, linear models and the random forest."""
